SELECT * FROM (
    WITH latest AS (
        SELECT
            strftime(snapshot_month, '%Y-%m') AS month,
            CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'current') AS BIGINT) AS c0,
            CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'dpd_1_30') AS BIGINT) AS c1,
            CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'dpd_31_60') AS BIGINT) AS c2,
            CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket = 'dpd_61_90') AS BIGINT) AS c3,
            CAST(count(DISTINCT account_id) FILTER (WHERE dpd_bucket IN ('dpd_91_180', 'charge_off')) AS BIGINT) AS c4
        FROM stg_monthly_balances
        WHERE snapshot_month >= DATE '2023-01-01'
        GROUP BY 1 ORDER BY 1 DESC LIMIT 1
    ),
    rows AS (
        SELECT 'Current' AS label, month, c0 AS n, greatest(c0, c1, c2, c3, c4) AS top FROM latest
        UNION ALL SELECT 'DPD 1-30', month, c1, greatest(c0, c1, c2, c3, c4) FROM latest
        UNION ALL SELECT 'DPD 31-60', month, c2, greatest(c0, c1, c2, c3, c4) FROM latest
        UNION ALL SELECT 'DPD 61-90', month, c3, greatest(c0, c1, c2, c3, c4) FROM latest
        UNION ALL SELECT '90+ / C-O', month, c4, greatest(c0, c1, c2, c3, c4) FROM latest
    )
    SELECT label, month, n AS account_count,
        CASE WHEN top = 0 THEN 0.0 ELSE CAST((2000 * n + top) // (2 * top) AS DOUBLE) / 10 END AS pct_of_max
    FROM rows
)
