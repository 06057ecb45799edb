-- Item fact lines of products flagged inactive.
SELECT f.product_id, count(*) AS n_lines, sum(f.sale_price) AS revenue, max(f.issue_date) AS last_issue
FROM fact_sales_item f JOIN dim_product d ON f.product_id = d.product_id
WHERE NOT d.is_active GROUP BY f.product_id
