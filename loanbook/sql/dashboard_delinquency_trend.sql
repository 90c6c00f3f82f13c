SELECT
    strftime(snapshot_month, '%Y-%m') AS month,
    CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'current') AS BIGINT) AS current_count,
    CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'dpd_1_30') AS BIGINT) AS dpd_30_count,
    CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'dpd_31_60') AS BIGINT) AS dpd_60_count,
    CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'dpd_61_90') AS BIGINT) AS dpd_90_count,
    CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket IN ('dpd_91_180', 'charge_off')) AS BIGINT)
        AS serious_delinq_count,
    CAST(count(DISTINCT account_id) AS BIGINT) AS total_accounts,
    CAST((20000 * count(DISTINCT account_id) FILTER (WHERE dpd_bucket <> 'current') + count(DISTINCT account_id))
        // (2 * count(DISTINCT account_id)) AS DOUBLE) / 100 AS delinquency_rate_pct
FROM stg_monthly_balances
WHERE snapshot_month >= DATE '2023-01-01'
GROUP BY 1
