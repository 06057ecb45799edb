-- Versions of each customer from the log of saves. A save of the same record
-- as the one before it opens no version; a deletion only ends one.
WITH activity AS (
    SELECT activity_id FROM erp_activity
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (
        SELECT activity_id FROM erp_activity WHERE length(coalesce(activity_desc, '')) > 200)
),
usable AS (
    SELECT *, op IS NOT DISTINCT FROM 'D' AS deleted FROM erp_person_log
    WHERE op IS NOT DISTINCT FROM 'D'
       OR (length(coalesce(legal_name, '')) <= 200 AND length(coalesce(trade_name, '')) <= 200
           AND (activity_id IS NULL OR activity_id IN (SELECT activity_id FROM activity)))
),
last_entry AS (
    SELECT customer_id, changed_at, deleted,
           CASE WHEN deleted THEN NULL ELSE {
               'legal_name': coalesce(legal_name, ''), 'trade_name': coalesce(trade_name, ''),
               'activity_id': activity_id, 'is_active': coalesce(is_active <> 0, true)} END AS saved
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at
        ORDER BY log_id DESC NULLS LAST, op DESC NULLS LAST, legal_name DESC NULLS LAST, trade_name DESC NULLS LAST,
                 activity_id DESC NULLS LAST, is_active DESC NULLS LAST) = 1
),
change AS (
    SELECT * FROM last_entry
    QUALIFY saved IS DISTINCT FROM lag(saved) OVER (PARTITION BY customer_id ORDER BY changed_at)
),
bounded AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to FROM change
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY changed_at) AS INTEGER) AS version,
       saved.legal_name AS legal_name, saved.trade_name AS trade_name, saved.activity_id AS activity_id,
       saved.is_active AS is_active, changed_at AS valid_from, valid_to
FROM bounded WHERE NOT deleted
