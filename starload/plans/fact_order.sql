-- Order header fact: invoiced orders with their order key, constraint
-- breakers left out, the latest change per order key.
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
prepared AS (
    SELECT lpad(CAST(branch_id AS VARCHAR), 2, '0') || lpad(series, 3, '0')
               || lpad(CAST(order_no AS VARCHAR), 10, '0') AS order_key,
           branch_id, series, order_no,
           coalesce(CASE WHEN isnan(gross_weight) THEN 0.0 ELSE gross_weight END, 0.0) AS gross_weight,
           coalesce(CASE WHEN isnan(order_value) THEN 0.0 ELSE order_value END, 0.0) AS order_value,
           customer_id, salesrep_id, issue_date, delivery_date, nature, status, subst_value, changed_at
    FROM erp_order WHERE status = 6
),
valid AS (
    SELECT * FROM prepared
    WHERE order_key IS NOT NULL
      AND branch_id IN (SELECT branch_id FROM erp_branch)
      AND customer_id IN (SELECT customer_id FROM customer)
      AND salesrep_id IN (SELECT salesrep_id FROM erp_staff WHERE length(coalesce(salesrep_name, '')) <= 200)
      AND delivery_date IS NOT NULL
      AND coalesce(length(nature), 0) <= 3
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_key
        ORDER BY changed_at DESC NULLS LAST, branch_id NULLS FIRST, series NULLS FIRST, order_no NULLS FIRST,
                 gross_weight NULLS FIRST, order_value NULLS FIRST, customer_id NULLS FIRST,
                 salesrep_id NULLS FIRST, issue_date NULLS FIRST, delivery_date NULLS FIRST,
                 nature NULLS FIRST, status NULLS FIRST, subst_value NULLS FIRST) AS rn
    FROM valid
)
SELECT order_key, branch_id, series, order_no, gross_weight, order_value, customer_id, salesrep_id,
       issue_date, delivery_date, nature, status, subst_value
FROM ranked WHERE rn = 1
