-- Returned against sold quantity per product.
WITH t AS (
    SELECT product_id,
           sum(CASE WHEN nature IN ('VE', 'VTE', 'VIN', 'VTI') THEN quantity ELSE 0.0 END) AS sold,
           sum(CASE WHEN nature IN ('DEV', 'DTR', 'DV') THEN quantity ELSE 0.0 END) AS returned,
           count(*) FILTER (WHERE nature IN ('DEV', 'DTR', 'DV')) AS n_return_lines
    FROM fact_sales_item GROUP BY product_id
)
SELECT product_id, sold, returned, CASE WHEN sold = 0 THEN NULL ELSE returned / sold END AS rate, n_return_lines FROM t
