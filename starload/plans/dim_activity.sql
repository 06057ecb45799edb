-- Activity dimension: blanked descriptions; ids with an over-length description are left out.
WITH prepared AS (
    SELECT activity_id, coalesce(activity_desc, '') AS activity_desc FROM erp_activity WHERE activity_id IS NOT NULL
)
SELECT DISTINCT activity_id, activity_desc FROM prepared
WHERE activity_id NOT IN (SELECT activity_id FROM prepared WHERE length(activity_desc) > 200)
