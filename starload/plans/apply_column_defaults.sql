-- Active flags with the warehouse default for every person and product row.
SELECT 'erp_person' AS table_name, customer_id AS id, coalesce(is_active <> 0, true) AS is_active,
       is_active IS NULL AS source_null
FROM erp_person
UNION ALL
SELECT 'erp_product', product_id, coalesce(is_active <> 0, true), is_active IS NULL FROM erp_product
