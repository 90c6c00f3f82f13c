SELECT r.account_id, r.payment_month, r.settled_amount, r.total_payment_attempts,
    EXISTS (SELECT 1 FROM stg_accounts AS a WHERE a.account_id = r.account_id) AS account_known
FROM payment_rollup AS r
WHERE r.account_id IS NOT NULL AND r.payment_month IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM stg_monthly_balances AS b
        WHERE b.account_id = r.account_id AND CAST(date_trunc('month', b.snapshot_month) AS DATE) = r.payment_month
    )
