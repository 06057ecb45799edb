-- Return tuples whose item key is null or matches no order line.
WITH sold AS (
    SELECT DISTINCT lpad(CAST(branch_id AS VARCHAR), 2, '0') || lpad(series, 3, '0')
        || lpad(CAST(order_no AS VARCHAR), 10, '0') || lpad(CAST(product_id AS VARCHAR), 11, '0') AS item_key
    FROM erp_order_item
),
returns AS (
    SELECT branch_id, series, order_no, product_id, count(*) AS n_rows,
           lpad(CAST(branch_id AS VARCHAR), 2, '0') || lpad(series, 3, '0')
        || lpad(CAST(order_no AS VARCHAR), 10, '0') || lpad(CAST(product_id AS VARCHAR), 11, '0') AS item_key
    FROM erp_return GROUP BY branch_id, series, order_no, product_id
)
SELECT branch_id, series, order_no, product_id, n_rows FROM returns r
WHERE r.item_key IS NULL OR NOT EXISTS (SELECT 1 FROM sold s WHERE s.item_key = r.item_key)
