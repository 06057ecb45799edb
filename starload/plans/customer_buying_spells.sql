-- Spells of sales orders with at most 90 days between neighbours.
WITH marked AS (
    SELECT *, coalesce(issue_date - lag(issue_date) OVER w > 90, true) AS starts
    FROM fact_order WHERE nature IN ('VE', 'VTE', 'VIN', 'VTI')
    WINDOW w AS (PARTITION BY customer_id ORDER BY issue_date, order_key)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customer_id ORDER BY issue_date, order_key) AS spell FROM marked
),
spells AS (
    SELECT customer_id, spell, min(issue_date) AS first_issue, max(issue_date) AS last_issue, count(*) AS n_orders,
           sum(order_value) AS total_value
    FROM numbered GROUP BY customer_id, spell
)
SELECT *, first_issue - lag(last_issue) OVER (PARTITION BY customer_id ORDER BY spell) AS pause_days FROM spells
