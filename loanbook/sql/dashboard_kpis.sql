SELECT
    CAST(count(DISTINCT a.account_id) AS BIGINT) AS total_accounts,
    CAST(count(DISTINCT a.borrower_id) AS BIGINT) AS total_borrowers,
    CAST((sum(s.mean_balance_e6) + 5000) // 10000 AS DOUBLE) / 100 AS total_portfolio_balance,
    CASE WHEN count(s.mean_util_e8) = 0 THEN NULL
        ELSE CAST((2 * sum(s.mean_util_e8) + 100000 * count(s.mean_util_e8)) // (200000 * count(s.mean_util_e8))
            AS DOUBLE) / 10 END AS avg_utilization_pct,
    CAST((20000 * count(*) FILTER (WHERE a.is_delinquent) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
        AS delinquency_rate_pct,
    CAST((20000 * count(*) FILTER (WHERE a.is_charged_off) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
        AS charge_off_rate_pct,
    CAST(count(*) FILTER (WHERE a.account_status = 'current') AS BIGINT) AS current_accounts,
    CAST(count(*) FILTER (WHERE a.account_status LIKE 'delinquent%') AS BIGINT) AS delinquent_accounts,
    CAST(count(*) FILTER (WHERE a.account_status = 'charged_off') AS BIGINT) AS charged_off_accounts
FROM stg_accounts AS a
LEFT JOIN (
    SELECT account_id,
        CASE WHEN count(statement_balance_cad) > 0 THEN
            (2 * CAST(sum(statement_balance_cad * 100) AS HUGEINT) * 10000 + count(statement_balance_cad))
                // (2 * count(statement_balance_cad)) END AS mean_balance_e6,
        CASE WHEN count(utilization_rate) > 0 THEN
            (2 * CAST(sum(utilization_rate * 10000) AS HUGEINT) * 10000 + count(utilization_rate))
                // (2 * count(utilization_rate)) END AS mean_util_e8
    FROM stg_monthly_balances GROUP BY account_id
) AS s ON a.account_id = s.account_id
