SELECT 'accounts.borrower_id' AS relationship, a.borrower_id AS child_key, CAST(count(*) AS BIGINT) AS orphan_rows
FROM stg_accounts AS a
WHERE a.borrower_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stg_borrowers AS b WHERE b.borrower_id = a.borrower_id)
GROUP BY a.borrower_id
UNION ALL
SELECT 'monthly_balances.account_id', m.account_id, CAST(count(*) AS BIGINT)
FROM stg_monthly_balances AS m
WHERE m.account_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stg_accounts AS a WHERE a.account_id = m.account_id)
GROUP BY m.account_id
