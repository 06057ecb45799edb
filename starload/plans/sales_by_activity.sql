-- Sales revenue per customer line of business.
SELECT c.activity_id, a.activity_desc, count(DISTINCT f.customer_id) AS n_customers, count(*) AS n_lines,
       sum(f.sale_price) AS revenue
FROM fact_sales_item f
LEFT JOIN dim_customer_load c ON f.customer_id = c.customer_id
LEFT JOIN dim_activity a ON c.activity_id = a.activity_id
WHERE f.nature IN ('VE', 'VTE', 'VIN', 'VTI')
GROUP BY 1, 2
