-- Mean and largest days from issue to delivery per branch and year of the header fact.
SELECT branch_id, CAST(year(issue_date) AS INTEGER) AS year, count(*) AS n_orders,
       avg(delivery_date - issue_date) AS avg_days, CAST(max(delivery_date - issue_date) AS INTEGER) AS max_days
FROM fact_order GROUP BY 1, 2
