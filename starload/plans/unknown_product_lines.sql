-- In-scope lines dropped because their product is not in the product dimension.
SELECT i.product_id, coalesce(i.product_id IN (SELECT product_id FROM erp_product), false) AS in_catalogue, count(*) AS n_lines
FROM erp_order_item i
JOIN erp_order o ON i.branch_id = o.branch_id AND i.series = o.series AND i.order_no = o.order_no
WHERE o.status = 6 AND o.issue_date >= DATE '2025-01-01' AND o.nature IN ('VE', 'VTE', 'VIN', 'VTI', 'DEV', 'DTR', 'DV')
  AND (i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM dim_product))
GROUP BY i.product_id
