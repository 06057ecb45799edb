-- Header gross weight against the summed weight of its lines, per invoiced order key.
WITH h AS (
    SELECT branch_id, series, order_no, max(coalesce(gross_weight, 0.0)) AS header_weight
    FROM erp_order
    WHERE status = 6 AND branch_id IS NOT NULL AND series IS NOT NULL AND order_no IS NOT NULL
    GROUP BY 1, 2, 3
),
l AS (
    SELECT branch_id, series, order_no,
           sum(coalesce(CASE WHEN isnan(gross_weight) THEN 0.0 ELSE gross_weight END, 0.0)) AS line_weight,
           count(*) AS n_lines
    FROM erp_order_item GROUP BY 1, 2, 3
)
SELECT h.branch_id, h.series, h.order_no, h.header_weight, coalesce(l.line_weight, 0.0) AS line_weight,
       CAST(coalesce(l.n_lines, 0) AS BIGINT) AS n_lines, h.header_weight - coalesce(l.line_weight, 0.0) AS difference
FROM h LEFT JOIN l ON h.branch_id = l.branch_id AND h.series = l.series AND h.order_no = l.order_no
