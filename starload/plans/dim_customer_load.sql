-- Customer dimension of a first load: blanked names, defaulted active flag,
-- over-length names and unknown activities left out.
WITH activity AS (
    SELECT activity_id FROM erp_activity
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (
        SELECT activity_id FROM erp_activity WHERE length(coalesce(activity_desc, '')) > 200)
)
SELECT DISTINCT customer_id, coalesce(legal_name, '') AS legal_name, coalesce(trade_name, '') AS trade_name,
       activity_id, coalesce(is_active <> 0, true) AS is_active
FROM erp_person
WHERE customer_id IS NOT NULL
  AND length(coalesce(legal_name, '')) <= 200
  AND length(coalesce(trade_name, '')) <= 200
  AND (activity_id IS NULL OR activity_id IN (SELECT activity_id FROM activity))
