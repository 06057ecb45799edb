-- Source values longer than their warehouse column, as text, per distinct value.
WITH cells AS (
    SELECT 'erp_person' AS table_name, 'legal_name' AS column_name, legal_name AS value, 200 AS lim FROM erp_person
    UNION ALL SELECT 'erp_person', 'trade_name', trade_name, 200 FROM erp_person
    UNION ALL SELECT 'erp_activity', 'activity_desc', activity_desc, 200 FROM erp_activity
    UNION ALL SELECT 'erp_staff', 'salesrep_name', salesrep_name, 200 FROM erp_staff
    UNION ALL SELECT 'erp_return_reason', 'reason_desc', reason_desc, 200 FROM erp_return_reason
    UNION ALL SELECT 'erp_product', 'product_desc', product_desc, 250 FROM erp_product
    UNION ALL SELECT 'erp_order', 'nature', nature, 3 FROM erp_order
    UNION ALL SELECT 'erp_order', 'series', series, 3 FROM erp_order
    UNION ALL SELECT 'erp_order', 'branch_id', CAST(branch_id AS VARCHAR), 2 FROM erp_order
    UNION ALL SELECT 'erp_order', 'order_no', CAST(order_no AS VARCHAR), 10 FROM erp_order
    UNION ALL SELECT 'erp_order_item', 'product_id', CAST(product_id AS VARCHAR), 11 FROM erp_order_item
)
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS n_rows
FROM cells WHERE length(value) > lim GROUP BY 1, 2, 3
