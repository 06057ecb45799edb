-- Item fact rows per issue year.
SELECT CAST(year(issue_date) AS INTEGER) AS year, count(*) AS n FROM fact_sales_item GROUP BY 1
