-- In-scope products: group 1 plus the allow-listed ids, active or not.
SELECT DISTINCT product_id, coalesce(product_desc, '') AS product_desc, coalesce(is_active <> 0, true) AS is_active
FROM erp_product
WHERE (group_id = 1 OR product_id IN (1801, 704, 1723))
  AND product_id IS NOT NULL AND length(coalesce(product_desc, '')) <= 250
