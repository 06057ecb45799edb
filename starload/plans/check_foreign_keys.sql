-- Missing parent values per source relation; null child values pass.
SELECT 'erp_order' AS child_table, 'branch_id' AS child_column, branch_id AS missing_value, count(*) AS n_rows
FROM erp_order WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM erp_branch WHERE branch_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'erp_order', 'customer_id', customer_id, count(*) FROM erp_order
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM erp_person) GROUP BY 3
UNION ALL
SELECT 'erp_order', 'salesrep_id', salesrep_id, count(*) FROM erp_order
WHERE salesrep_id IS NOT NULL AND salesrep_id NOT IN (SELECT salesrep_id FROM erp_staff) GROUP BY 3
UNION ALL
SELECT 'erp_person', 'activity_id', activity_id, count(*) FROM erp_person
WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM erp_activity WHERE activity_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'erp_order_item', 'branch_id', branch_id, count(*) FROM erp_order_item
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM erp_branch WHERE branch_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'erp_order_item', 'product_id', product_id, count(*) FROM erp_order_item
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM erp_product) GROUP BY 3
UNION ALL
SELECT 'erp_return', 'reason_id', reason_id, count(*) FROM erp_return
WHERE reason_id IS NOT NULL AND reason_id NOT IN (SELECT reason_id FROM erp_return_reason WHERE reason_id IS NOT NULL) GROUP BY 3
