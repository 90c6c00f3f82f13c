SELECT account_id, CAST(missing AS DATE) AS missing_month,
    CAST(12 * (year(missing) - year(prev)) + month(missing) - month(prev) AS INTEGER) AS months_since_previous
FROM (
    SELECT account_id, prev, unnest(generate_series(prev + INTERVAL 1 MONTH, m - INTERVAL 1 MONTH, INTERVAL 1 MONTH))
        AS missing
    FROM (
        SELECT account_id, m, lag(m) OVER (PARTITION BY account_id ORDER BY m) AS prev
        FROM (SELECT DISTINCT account_id, CAST(date_trunc('month', snapshot_month) AS DATE) AS m FROM stg_monthly_balances)
    )
    WHERE prev IS NOT NULL AND prev + INTERVAL 1 MONTH < m
)
