-- Invoiced orders changed more than 60 days after the start of their issue day (UTC).
SELECT DISTINCT branch_id, series, order_no, issue_date, changed_at,
       CAST(date_diff('day', issue_date, CAST(changed_at AS DATE)) AS INTEGER) AS lag_days
FROM erp_order
WHERE status = 6 AND changed_at > CAST(issue_date AS TIMESTAMPTZ) + INTERVAL 60 DAY
