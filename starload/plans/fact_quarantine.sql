-- Candidate fact lines set aside, one row per distinct line and broken rule.
WITH activity AS (
    SELECT activity_id FROM erp_activity
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (
        SELECT activity_id FROM erp_activity WHERE length(coalesce(activity_desc, '')) > 200)
),
customer AS (
    SELECT customer_id FROM erp_person
    WHERE customer_id IS NOT NULL AND length(coalesce(legal_name, '')) <= 200
      AND length(coalesce(trade_name, '')) <= 200
      AND (activity_id IS NULL OR activity_id IN (SELECT activity_id FROM activity))
),
product AS (
    SELECT product_id FROM erp_product
    WHERE (group_id = 1 OR product_id IN (1801, 704, 1723)) AND length(coalesce(product_desc, '')) <= 250
),
lines AS (
    SELECT lpad(CAST(i.branch_id AS VARCHAR), 2, '0') || lpad(i.series, 3, '0')
               || lpad(CAST(i.order_no AS VARCHAR), 10, '0') || lpad(CAST(i.product_id AS VARCHAR), 11, '0') AS item_key,
           i.branch_id, i.series, i.order_no, i.product_id, i.line_no,
           i.branch_id IN (SELECT branch_id FROM erp_branch WHERE branch_id IS NOT NULL) AS known_branch,
           coalesce(o.customer_id IN (SELECT customer_id FROM customer), false) AS known_customer,
           coalesce(o.salesrep_id IN (SELECT salesrep_id FROM erp_staff WHERE length(coalesce(salesrep_name, '')) <= 200), false) AS known_salesrep,
           o.delivery_date
    FROM erp_order_item i
    JOIN erp_order o ON i.branch_id = o.branch_id AND i.series = o.series AND i.order_no = o.order_no
    WHERE o.status = 6 AND o.issue_date >= DATE '2025-01-01'
      AND o.nature IN ('VE', 'VTE', 'VIN', 'VTI', 'DEV', 'DTR', 'DV')
      AND i.product_id IN (SELECT product_id FROM product)
)
SELECT DISTINCT item_key, branch_id, series, order_no, product_id, line_no, 'unknown_branch' AS rule FROM lines WHERE NOT known_branch
UNION
SELECT DISTINCT item_key, branch_id, series, order_no, product_id, line_no, 'unknown_customer' FROM lines WHERE NOT known_customer
UNION
SELECT DISTINCT item_key, branch_id, series, order_no, product_id, line_no, 'unknown_salesrep' FROM lines WHERE NOT known_salesrep
UNION
SELECT DISTINCT item_key, branch_id, series, order_no, product_id, line_no, 'null_delivery_date' FROM lines WHERE delivery_date IS NULL
