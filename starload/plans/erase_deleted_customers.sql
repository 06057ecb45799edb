-- Stored rows of customers that the ERP has deleted, with their names erased.
-- Such a customer has no record today, so the upsert keeps its earlier row.
WITH gone AS (
    SELECT customer_id FROM (
        SELECT customer_id, op FROM erp_person_log
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY changed_at DESC, log_id DESC NULLS LAST, op DESC NULLS LAST) = 1)
    WHERE op = 'D' AND customer_id NOT IN (SELECT customer_id FROM erp_person)
)
SELECT 'dim_customer' AS table_name, customer_id, CAST(NULL AS INTEGER) AS version, '' AS legal_name, '' AS trade_name,
       activity_id, is_active, NULL AS valid_from, NULL AS valid_to
FROM dw_customer_prior WHERE customer_id IN (SELECT customer_id FROM gone)
UNION ALL
SELECT 'dim_customer_history', customer_id, version, '', '', activity_id, is_active, valid_from, valid_to
FROM dim_customer_history WHERE customer_id IN (SELECT customer_id FROM gone)
