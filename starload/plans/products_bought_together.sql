-- Pairs of products that share at least two orders.
WITH baskets AS (
    SELECT DISTINCT left(item_key, 15) AS order_key, product_id
    FROM fact_sales_item WHERE nature IN ('VE', 'VTE', 'VIN', 'VTI')
),
totals AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
    FROM baskets a JOIN baskets b ON a.order_key = b.order_key AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, n_orders, x.n AS orders_a, y.n AS orders_b,
       n_orders / x.n AS confidence_ab, n_orders / y.n AS confidence_ba,
       n_orders * (SELECT count(DISTINCT order_key) FROM baskets) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN totals x ON x.product_id = product_a JOIN totals y ON y.product_id = product_b
