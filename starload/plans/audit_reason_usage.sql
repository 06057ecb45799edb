-- How often each return reason is used in the item fact.
SELECT f.reason_id, d.reason_desc, f.n
FROM (SELECT reason_id, count(*) AS n FROM fact_sales_item GROUP BY reason_id) f
LEFT JOIN dim_return_reason d ON f.reason_id = d.reason_id
