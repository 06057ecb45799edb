-- Orders with a missing delivery date or one before the issue date.
SELECT DISTINCT branch_id, series, order_no, issue_date, delivery_date,
       CASE WHEN delivery_date IS NULL THEN 'missing' ELSE 'before_issue' END AS problem
FROM erp_order WHERE delivery_date IS NULL OR delivery_date < issue_date
