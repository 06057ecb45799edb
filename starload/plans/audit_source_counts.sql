-- Invoiced source orders per issue year.
SELECT CAST(year(issue_date) AS INTEGER) AS year, count(*) AS total_source
FROM erp_order WHERE status = 6 GROUP BY 1
