-- Return reasons plus the fallback member; a source row beats the fallback,
-- then the smallest description in binary order wins.
WITH candidates AS (
    SELECT reason_id, coalesce(reason_desc, '') AS reason_desc, 0 AS priority FROM erp_return_reason
    WHERE reason_id IS NOT NULL
    UNION ALL SELECT CAST(999999 AS BIGINT), 'SEM MOTIVO', 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reason_id ORDER BY priority, reason_desc) AS rn
    FROM candidates
)
SELECT reason_id, reason_desc FROM ranked WHERE rn = 1
