-- Item keys shared by two or more distinct source tuples.
WITH tuples AS (
    SELECT DISTINCT branch_id, series, order_no, product_id FROM erp_order_item
    WHERE branch_id IS NOT NULL AND series IS NOT NULL AND order_no IS NOT NULL AND product_id IS NOT NULL
)
SELECT lpad(CAST(branch_id AS VARCHAR), 2, '0') || lpad(series, 3, '0') || lpad(CAST(order_no AS VARCHAR), 10, '0')
           || lpad(CAST(product_id AS VARCHAR), 11, '0') AS item_key,
       count(*) AS n_sources
FROM tuples GROUP BY 1 HAVING count(*) > 1
