-- Customer keys labelled against the stored dimension.
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL THEN 'insert'
            WHEN s.customer_id IS NULL THEN 'retained'
            WHEN s.legal_name IS DISTINCT FROM t.legal_name OR s.trade_name IS DISTINCT FROM t.trade_name
              OR s.activity_id IS DISTINCT FROM t.activity_id OR s.is_active IS DISTINCT FROM t.is_active THEN 'update'
            ELSE 'unchanged' END AS action
FROM dim_customer_load s FULL OUTER JOIN dw_customer_prior t ON s.customer_id = t.customer_id
