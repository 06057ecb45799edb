-- Item keys matched by two or more return records.
SELECT lpad(CAST(branch_id AS VARCHAR), 2, '0') || lpad(series, 3, '0') || lpad(CAST(order_no AS VARCHAR), 10, '0')
           || lpad(CAST(product_id AS VARCHAR), 11, '0') AS item_key,
       count(*) AS n_returns, count(DISTINCT reason_id) AS n_reasons
FROM erp_return
WHERE branch_id IS NOT NULL AND series IS NOT NULL AND order_no IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
