-- In-scope order lines (as a multiset; the order is checked separately).
SELECT i.branch_id, i.order_no, i.product_id, i.series, i.line_no, o.nature, i.quantity
FROM erp_order_item i
JOIN erp_order o ON i.branch_id = o.branch_id AND i.series = o.series AND i.order_no = o.order_no
WHERE o.status = 6 AND o.issue_date >= DATE '2025-01-01' AND o.nature IN ('VE', 'VTE', 'VIN', 'VTI', 'DEV', 'DTR', 'DV')
