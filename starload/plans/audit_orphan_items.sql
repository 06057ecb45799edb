-- Order-line keys without an order header (a null key part never matches).
SELECT i.branch_id, i.series, i.order_no, count(*) AS n_lines
FROM erp_order_item i
WHERE NOT EXISTS (
    SELECT 1 FROM erp_order o
    WHERE o.branch_id = i.branch_id AND o.series = i.series AND o.order_no = i.order_no)
GROUP BY i.branch_id, i.series, i.order_no
