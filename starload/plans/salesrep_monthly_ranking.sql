-- Sales reps ranked by monthly revenue.
WITH m AS (
    SELECT date_trunc('month', issue_date)::DATE AS month, salesrep_id, sum(sale_price) AS revenue,
           count(DISTINCT (branch_id, order_no)) AS n_orders
    FROM fact_sales_item WHERE nature IN ('VE', 'VTE', 'VIN', 'VTI') GROUP BY 1, 2
)
SELECT m.month, m.salesrep_id, s.salesrep_name, m.revenue, m.n_orders,
       CAST(rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC) AS INTEGER) AS rank
FROM m LEFT JOIN dim_salesrep s ON m.salesrep_id = s.salesrep_id
