-- Quantities more than three quartile ranges outside the quartiles of their product.
WITH quartiles AS (
    SELECT product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.5) AS median, quantile_cont(quantity, 0.75) AS q3
    FROM fact_sales_item GROUP BY product_id
),
bounds AS (SELECT product_id, median, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles)
SELECT item_key, product_id, quantity, sale_price, median, low, high
FROM fact_sales_item JOIN bounds USING (product_id)
WHERE quantity < low - 0.001 OR quantity > high + 0.001
