-- Item fact of a first load into an empty warehouse, stated in plain SQL
-- over the ERP tables: in-scope invoiced lines of known products with their
-- resolved return reason, lines breaking a constraint left out, one row per
-- item key.
WITH dim_branch AS (
    SELECT DISTINCT branch_id FROM erp_branch WHERE branch_id IS NOT NULL
),
long_activity AS (
    SELECT activity_id FROM erp_activity WHERE length(coalesce(activity_desc, '')) > 200
),
dim_activity AS (
    SELECT DISTINCT activity_id FROM erp_activity
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM long_activity)
),
dim_customer AS (
    SELECT DISTINCT customer_id FROM erp_person
    WHERE customer_id IS NOT NULL
      AND length(coalesce(legal_name, '')) <= 200
      AND length(coalesce(trade_name, '')) <= 200
      AND (activity_id IS NULL OR activity_id IN (SELECT activity_id FROM dim_activity))
),
dim_salesrep AS (
    SELECT DISTINCT salesrep_id FROM erp_staff
    WHERE salesrep_id IS NOT NULL AND length(coalesce(salesrep_name, '')) <= 200
),
dim_return_reason AS (
    SELECT reason_id FROM erp_return_reason
    WHERE reason_id IS NOT NULL
    UNION SELECT CAST(999999 AS BIGINT)
),
dim_product AS (
    SELECT DISTINCT product_id FROM erp_product
    WHERE (group_id = 1 OR product_id IN (1801, 704, 1723))
      AND product_id IS NOT NULL AND length(coalesce(product_desc, '')) <= 250
),
lines AS (
    SELECT
        lpad(CAST(i.branch_id AS VARCHAR), 2, '0') || lpad(i.series, 3, '0')
            || lpad(CAST(i.order_no AS VARCHAR), 10, '0') || lpad(CAST(i.product_id AS VARCHAR), 11, '0') AS item_key,
        i.branch_id, o.customer_id, o.salesrep_id, i.product_id, o.nature, i.order_no,
        o.issue_date, o.delivery_date, i.line_no,
        coalesce(CASE WHEN isnan(i.quantity) THEN 0.0 ELSE i.quantity END, 0.0) AS quantity,
        coalesce(CASE WHEN isnan(i.gross_weight) THEN 0.0 ELSE i.gross_weight END, 0.0) AS gross_weight,
        coalesce(CASE WHEN isnan(i.sale_price) THEN 0.0 ELSE i.sale_price END, 0.0) AS sale_price,
        coalesce(CASE WHEN isnan(i.subst_value) THEN 0.0 ELSE i.subst_value END, 0.0) AS subst_value
    FROM erp_order_item i
    JOIN erp_order o ON i.branch_id = o.branch_id AND i.series = o.series AND i.order_no = o.order_no
    WHERE o.status = 6
      AND o.issue_date >= DATE '2025-01-01'
      AND o.nature IN ('VE', 'VTE', 'VIN', 'VTI', 'DEV', 'DTR', 'DV')
      AND i.product_id IN (SELECT product_id FROM dim_product)
),
loadable AS (
    SELECT * FROM lines
    WHERE branch_id IN (SELECT branch_id FROM dim_branch)
      AND customer_id IN (SELECT customer_id FROM dim_customer)
      AND salesrep_id IN (SELECT salesrep_id FROM dim_salesrep)
      AND delivery_date IS NOT NULL
),
return_reason AS (
    SELECT
        lpad(CAST(branch_id AS VARCHAR), 2, '0') || lpad(series, 3, '0')
            || lpad(CAST(order_no AS VARCHAR), 10, '0') || lpad(CAST(product_id AS VARCHAR), 11, '0') AS item_key,
        min(reason_id) AS valid_reason
    FROM erp_return
    WHERE reason_id IN (SELECT reason_id FROM dim_return_reason)
    GROUP BY 1
),
resolved AS (
    SELECT l.*,
        CASE WHEN l.nature IN ('DEV', 'DTR', 'DV') AND r.valid_reason IS NOT NULL
             THEN r.valid_reason ELSE CAST(999999 AS BIGINT) END AS reason_id
    FROM loadable l LEFT JOIN return_reason r ON l.item_key = r.item_key
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_key
        ORDER BY line_no DESC NULLS LAST, reason_id ASC NULLS FIRST,
                 quantity DESC NULLS LAST, sale_price DESC NULLS LAST,
                 gross_weight DESC NULLS LAST, subst_value DESC NULLS LAST,
                 branch_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, salesrep_id ASC NULLS FIRST,
                 product_id ASC NULLS FIRST, nature ASC NULLS FIRST, order_no ASC NULLS FIRST,
                 issue_date ASC NULLS FIRST, delivery_date ASC NULLS FIRST
    ) AS rn
    FROM resolved
)
SELECT item_key, branch_id, customer_id, salesrep_id, product_id, reason_id, nature, order_no,
       issue_date, delivery_date, quantity, gross_weight, sale_price, subst_value
FROM ranked WHERE rn = 1
