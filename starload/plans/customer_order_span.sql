-- First and last invoiced order, order count and value per customer.
SELECT customer_id, min(issue_date) AS first_issue, max(issue_date) AS last_issue, count(*) AS n_orders,
       sum(order_value) AS total_value
FROM fact_order GROUP BY customer_id
