SELECT 'raw_borrowers' AS table_name, borrower_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM raw_borrowers WHERE borrower_id IS NOT NULL GROUP BY borrower_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_accounts', account_id, CAST(count(*) AS BIGINT)
FROM raw_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_monthly_balances', balance_id, CAST(count(*) AS BIGINT)
FROM raw_monthly_balances WHERE balance_id IS NOT NULL GROUP BY balance_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_payments', payment_id, CAST(count(*) AS BIGINT)
FROM raw_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
