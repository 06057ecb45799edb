-- The order-line table itself, every row as often as it occurs.
SELECT branch_id, series, order_no, product_id, line_no, quantity, gross_weight, sale_price, subst_value
FROM erp_order_item
