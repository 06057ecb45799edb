-- Every order line with its composite item key, repeats kept.
SELECT branch_id, series, order_no, product_id,
       lpad(CAST(branch_id AS VARCHAR), 2, '0') || lpad(series, 3, '0') || lpad(CAST(order_no AS VARCHAR), 10, '0')
           || lpad(CAST(product_id AS VARCHAR), 11, '0') AS item_key
FROM erp_order_item
