, closings AS (
    SELECT CAST(unnest(generate_series(
        (SELECT date_trunc('month', min(received_at)) FROM statements_received),
        (SELECT date_trunc('month', max(received_at)) + INTERVAL 1 MONTH FROM statements_received),
        INTERVAL 1 MONTH)) AS DATE) AS closing
),
shown AS (
    SELECT c.closing, s.*
    FROM closings AS c
    INNER JOIN statements_received AS s ON s.received_at < c.closing
    QUALIFY row_number() OVER (
        PARTITION BY c.closing, s.account_id, s.month
        ORDER BY s.received_at DESC, s.balance_id DESC, s.days_past_due DESC NULLS LAST, s.statement_balance_cad DESC NULLS LAST
    ) = 1
),
latest AS (SELECT closing, max(month) AS month FROM shown GROUP BY closing)
SELECT
    cur.account_id,
    cur.month AS statement_month,
    cur.closing AS closing_date,
    prv.statement_balance_cad AS old_balance_cad,
    cur.statement_balance_cad AS new_balance_cad,
    prv.dpd_bucket AS old_dpd_bucket,
    cur.dpd_bucket AS new_dpd_bucket,
    cur.month >= l.month - INTERVAL 3 MONTH AS reached_by_refresh
FROM shown AS cur
INNER JOIN shown AS prv
    ON prv.account_id = cur.account_id AND prv.month = cur.month AND cur.closing = CAST(prv.closing + INTERVAL 1 MONTH AS DATE)
INNER JOIN latest AS l ON l.closing = prv.closing
WHERE prv.statement_balance_cad IS DISTINCT FROM cur.statement_balance_cad OR prv.dpd_bucket <> cur.dpd_bucket
