SELECT 'raw_borrowers' AS table_name, borrower_id AS row_key, 'null_borrower_id' AS reason,
    CAST(NULL AS TIMESTAMP) AS received_at
FROM raw_borrowers WHERE borrower_id IS NULL
UNION ALL
SELECT 'raw_accounts', account_id,
    CASE
        WHEN account_id IS NULL THEN 'null_account_id'
        WHEN borrower_id IS NULL THEN 'null_borrower_id'
        ELSE 'orphan_borrower'
    END,
    CAST(NULL AS TIMESTAMP)
FROM raw_accounts AS a
WHERE account_id IS NULL OR borrower_id IS NULL
    OR NOT EXISTS (SELECT 1 FROM stg_borrowers AS b WHERE b.borrower_id = a.borrower_id)
UNION ALL
SELECT 'raw_monthly_balances', balance_id,
    CASE
        WHEN balance_id IS NULL THEN 'null_balance_id'
        WHEN account_id IS NULL THEN 'null_account_id'
        WHEN snapshot_month IS NULL THEN 'null_snapshot_month'
        ELSE 'orphan_account'
    END,
    CAST(timezone('UTC', received_at) AS TIMESTAMP)
FROM raw_monthly_balances AS m
WHERE balance_id IS NULL OR account_id IS NULL OR snapshot_month IS NULL
    OR NOT EXISTS (SELECT 1 FROM stg_accounts AS a WHERE a.account_id = m.account_id)
UNION ALL
SELECT 'raw_payments', payment_id,
    CASE
        WHEN payment_id IS NULL THEN 'null_payment_id'
        WHEN account_id IS NULL THEN 'null_account_id'
        ELSE 'orphan_account'
    END,
    CAST(timezone('UTC', received_at) AS TIMESTAMP)
FROM raw_payments AS p
WHERE payment_id IS NULL OR account_id IS NULL
    OR NOT EXISTS (SELECT 1 FROM stg_accounts AS a WHERE a.account_id = p.account_id)
