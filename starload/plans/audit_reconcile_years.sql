-- Invoiced source orders against header-fact rows per year.
WITH s AS (SELECT CAST(year(issue_date) AS INTEGER) AS year, count(*) AS n FROM erp_order WHERE status = 6 GROUP BY 1),
w AS (SELECT CAST(year(issue_date) AS INTEGER) AS year, count(*) AS n FROM fact_order GROUP BY 1)
SELECT coalesce(s.year, w.year) AS year, CAST(coalesce(s.n, 0) AS BIGINT) AS total_source,
       CAST(coalesce(w.n, 0) AS BIGINT) AS total_warehouse,
       CAST(coalesce(s.n, 0) - coalesce(w.n, 0) AS BIGINT) AS difference
FROM s FULL OUTER JOIN w ON s.year = w.year
