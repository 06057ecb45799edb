-- The ten products with the highest sales revenue per issue year.
WITH p AS (
    SELECT CAST(year(issue_date) AS INTEGER) AS year, product_id, sum(sale_price) AS revenue, sum(quantity) AS quantity
    FROM fact_sales_item WHERE nature IN ('VE', 'VTE', 'VIN', 'VTI') GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM p)
SELECT r.year, r.rank, r.product_id, d.product_desc, r.revenue, r.quantity
FROM r LEFT JOIN dim_product d ON r.product_id = d.product_id WHERE r.rank <= 10
