-- Null counts of the source columns that feed required warehouse columns.
WITH o AS (SELECT * FROM erp_order), i AS (SELECT * FROM erp_order_item)
SELECT 'erp_order' AS table_name, c AS column_name, n AS null_rows FROM (
    SELECT unnest(['branch_id', 'series', 'order_no', 'customer_id', 'salesrep_id', 'nature', 'status',
                   'issue_date', 'delivery_date', 'gross_weight', 'order_value']) AS c,
           unnest([count(*) FILTER (WHERE branch_id IS NULL), count(*) FILTER (WHERE series IS NULL),
                   count(*) FILTER (WHERE order_no IS NULL), count(*) FILTER (WHERE customer_id IS NULL),
                   count(*) FILTER (WHERE salesrep_id IS NULL), count(*) FILTER (WHERE nature IS NULL),
                   count(*) FILTER (WHERE status IS NULL), count(*) FILTER (WHERE issue_date IS NULL),
                   count(*) FILTER (WHERE delivery_date IS NULL), count(*) FILTER (WHERE gross_weight IS NULL),
                   count(*) FILTER (WHERE order_value IS NULL)]) AS n
    FROM o)
UNION ALL
SELECT 'erp_order_item', c, n FROM (
    SELECT unnest(['branch_id', 'series', 'order_no', 'product_id', 'quantity', 'gross_weight', 'sale_price']) AS c,
           unnest([count(*) FILTER (WHERE branch_id IS NULL), count(*) FILTER (WHERE series IS NULL),
                   count(*) FILTER (WHERE order_no IS NULL), count(*) FILTER (WHERE product_id IS NULL),
                   count(*) FILTER (WHERE quantity IS NULL), count(*) FILTER (WHERE gross_weight IS NULL),
                   count(*) FILTER (WHERE sale_price IS NULL)]) AS n
    FROM i)
UNION ALL
SELECT 'erp_person', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM erp_person
UNION ALL
SELECT 'erp_person', 'legal_name', count(*) FILTER (WHERE legal_name IS NULL) FROM erp_person
UNION ALL
SELECT 'erp_product', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM erp_product
UNION ALL
SELECT 'erp_product', 'product_desc', count(*) FILTER (WHERE product_desc IS NULL) FROM erp_product
UNION ALL
SELECT 'erp_staff', 'salesrep_id', count(*) FILTER (WHERE salesrep_id IS NULL) FROM erp_staff
UNION ALL
SELECT 'erp_staff', 'salesrep_name', count(*) FILTER (WHERE salesrep_name IS NULL) FROM erp_staff
