, owners AS (
    SELECT account_id, min(borrower_id) AS borrower_id, min(opened_at) AS opened_at
    FROM stg_accounts
    GROUP BY account_id
    HAVING count(DISTINCT borrower_id) = 1 AND count(DISTINCT opened_at) = 1 AND count(*) = count(opened_at)
),
history_months AS (SELECT i, CAST(DATE '2025-04-01' - to_months(CAST(i AS INTEGER)) AS DATE) AS month FROM range(24) AS t (i))
SELECT
    s.account_id,
    o.borrower_id,
    o.opened_at,
    s.month AS reporting_month,
    s.statement_balance_cad,
    s.credit_limit_cad,
    s.days_past_due,
    (
        SELECT string_agg(CASE h.dpd_bucket
            WHEN 'current' THEN '0' WHEN 'dpd_1_30' THEN '1' WHEN 'dpd_31_60' THEN '2' WHEN 'dpd_61_90' THEN '3'
            WHEN 'dpd_91_180' THEN '4' WHEN 'charge_off' THEN '5' WHEN 'unknown' THEN 'X' ELSE '-' END, '' ORDER BY m.i)
        FROM history_months AS m
        LEFT JOIN monthly_statements AS h ON h.account_id = s.account_id AND h.month = m.month
    ) AS payment_history,
    (
        SELECT min(late.month) FROM monthly_statements AS late
        WHERE late.account_id = s.account_id AND late.month <= s.month AND late.month > coalesce(
            (
                SELECT max(fine.month) FROM monthly_statements AS fine
                WHERE fine.account_id = s.account_id AND fine.month <= s.month AND NOT coalesce(fine.days_past_due > 0, false)
            ), DATE '1900-01-01')
    ) AS delinquent_since,
    (
        SELECT max(b.statement_balance_cad) FROM monthly_statements AS b WHERE b.account_id = s.account_id AND b.month <= s.month
    ) AS highest_balance_cad
FROM monthly_statements AS s
INNER JOIN owners AS o ON o.account_id = s.account_id
WHERE s.month = DATE '2025-04-01'
