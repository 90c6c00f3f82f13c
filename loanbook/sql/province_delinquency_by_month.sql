SELECT snapshot_month, province_code, account_count, past_due_accounts,
    CASE WHEN account_count = 0 THEN 0.0
        ELSE CAST((20000 * past_due_accounts + account_count) // (2 * account_count) AS DOUBLE) / 100 END
        AS past_due_rate_pct
FROM (
    SELECT snapshot_month, province_code,
        CAST(count(DISTINCT account_id) AS BIGINT) AS account_count,
        CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket NOT IN ('current', 'unknown')) AS BIGINT)
            AS past_due_accounts
    FROM credit_report GROUP BY snapshot_month, province_code
)
