-- Nature and series codes equal to a known code only after trimming and upper-casing.
SELECT 'nature' AS column_name, nature AS value, upper(trim(nature)) AS canonical, count(*) AS n_rows
FROM erp_order
WHERE nature IS NOT NULL
  AND nature NOT IN ('VE', 'VTE', 'VIN', 'VTI', 'DEV', 'DTR', 'DV', 'BON', 'TRF', 'REM')
  AND upper(trim(nature)) IN ('VE', 'VTE', 'VIN', 'VTI', 'DEV', 'DTR', 'DV', 'BON', 'TRF', 'REM')
GROUP BY nature
UNION ALL
SELECT 'series', series, upper(trim(series)), count(*) FROM erp_order
WHERE series IS NOT NULL AND series NOT IN ('1', 'A2', '2', 'U') AND upper(trim(series)) IN ('1', 'A2', '2', 'U')
GROUP BY series
