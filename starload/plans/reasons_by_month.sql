-- Return lines and returned quantity per month and reason.
SELECT date_trunc('month', issue_date)::DATE AS month, reason_id, count(*) AS n_lines, sum(quantity) AS quantity
FROM fact_sales_item WHERE nature IN ('DEV', 'DTR', 'DV') GROUP BY 1, 2
