SELECT * FROM (
    WITH d AS (
        SELECT
            strftime(snapshot_month, '%Y-%m') AS month,
            CAST(count(DISTINCT account_id) AS BIGINT) AS total_accounts,
            CAST((20000 * count(DISTINCT account_id) FILTER (WHERE dpd_bucket <> 'current') + count(DISTINCT account_id))
                // (2 * count(DISTINCT account_id)) AS DOUBLE) / 100 AS rate
        FROM stg_monthly_balances WHERE snapshot_month >= DATE '2023-01-01' GROUP BY 1
    ),
    n AS (
        SELECT
            strftime(payment_month, '%Y-%m') AS month,
            CAST(count(*) FILTER (WHERE is_nsf_return) AS BIGINT) AS nsf_count,
            CAST((200000 * count(*) FILTER (WHERE is_nsf_return) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS rate
        FROM stg_payments WHERE payment_month >= DATE '2023-01-01' GROUP BY 1
    ),
    dk AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS back FROM d),
    nk AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS back FROM n)
    SELECT 'delinquency' AS series, month,
        CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, rate AS rate_pct, total_accounts AS headline_count
    FROM dk WHERE back <= 12
    UNION ALL
    SELECT 'nsf', month, CAST(row_number() OVER (ORDER BY month) AS INTEGER), rate, nsf_count FROM nk WHERE back <= 12
)
