-- Today's customers upserted into the stored dimension: source keys take the
-- source row, keys only stored (or quarantined today) keep the stored row.
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.legal_name ELSE t.legal_name END AS legal_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.trade_name ELSE t.trade_name END AS trade_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.activity_id ELSE t.activity_id END AS activity_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.is_active ELSE t.is_active END AS is_active
FROM dim_customer_load s FULL OUTER JOIN dw_customer_prior t ON s.customer_id = t.customer_id
