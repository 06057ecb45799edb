-- Moves between neighbouring status events of an order, per branch.
WITH events AS (
    SELECT branch_id, series, order_no, status, changed_at FROM erp_order
    UNION SELECT branch_id, series, order_no, status, changed_at FROM erp_order_log
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY branch_id, series, order_no ORDER BY changed_at NULLS FIRST, status NULLS FIRST) AS n
    FROM events
)
SELECT a.branch_id, a.status AS from_status, b.status AS to_status, count(*) AS n_moves,
       avg(epoch_us(b.changed_at) - epoch_us(a.changed_at)) / 3.6e9 AS avg_hours,
       max(epoch_us(b.changed_at) - epoch_us(a.changed_at)) / 3.6e9 AS max_hours
FROM numbered a JOIN numbered b
  ON a.branch_id IS NOT DISTINCT FROM b.branch_id AND a.series IS NOT DISTINCT FROM b.series
 AND a.order_no IS NOT DISTINCT FROM b.order_no AND b.n = a.n + 1
GROUP BY ALL
