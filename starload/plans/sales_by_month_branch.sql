-- Lines, quantity, weight and revenue per month, branch and kind.
SELECT date_trunc('month', issue_date)::DATE AS month, branch_id,
       CASE WHEN nature IN ('DEV', 'DTR', 'DV') THEN 'return' ELSE 'sale' END AS kind,
       count(*) AS n_lines, sum(quantity) AS quantity, sum(gross_weight) AS gross_weight, sum(sale_price) AS revenue
FROM fact_sales_item GROUP BY 1, 2, 3
