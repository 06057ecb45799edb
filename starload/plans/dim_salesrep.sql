-- Sales rep dimension: all staff, blanked names, over-length names left out.
SELECT DISTINCT salesrep_id, coalesce(salesrep_name, '') AS salesrep_name FROM erp_staff
WHERE salesrep_id IS NOT NULL AND length(coalesce(salesrep_name, '')) <= 200
