SELECT a.account_id, a.product_type, a.account_status,
    l.snapshot_month AS last_snapshot_month, l.statement_balance_cad, l.utilization_rate, l.days_past_due, l.dpd_bucket,
    CAST(coalesce(c.n, 0) AS BIGINT) AS statement_count
FROM (
    SELECT account_id, max(product_type) AS product_type, max(account_status) AS account_status
    FROM stg_accounts WHERE account_id IS NOT NULL GROUP BY account_id
) AS a
LEFT JOIN (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id
            ORDER BY snapshot_month DESC, balance_id DESC, statement_balance_cad DESC NULLS LAST,
                utilization_rate DESC NULLS LAST, days_past_due DESC NULLS LAST, dpd_bucket DESC NULLS LAST
        ) AS rn
        FROM stg_monthly_balances
    ) WHERE rn = 1
) AS l ON a.account_id = l.account_id
LEFT JOIN (SELECT account_id, count(*) AS n FROM stg_monthly_balances GROUP BY account_id) AS c
    ON a.account_id = c.account_id
