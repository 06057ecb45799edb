-- The customer version that was open when the issue date of a sale ended.
SELECT f.item_key, f.customer_id, f.issue_date, h.version, h.activity_id, h.is_active
FROM fact_sales_item f LEFT JOIN dim_customer_history h
  ON f.customer_id = h.customer_id
 AND epoch_us(h.valid_from) < epoch_us(CAST(f.issue_date + 1 AS TIMESTAMP))
 AND (h.valid_to IS NULL OR epoch_us(h.valid_to) >= epoch_us(CAST(f.issue_date + 1 AS TIMESTAMP)))
