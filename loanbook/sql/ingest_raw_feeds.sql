SELECT 'raw_borrowers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_borrowers
UNION ALL SELECT 'raw_accounts', CAST(count(*) AS BIGINT) FROM raw_accounts
UNION ALL SELECT 'raw_monthly_balances', CAST(count(*) AS BIGINT) FROM raw_monthly_balances
UNION ALL SELECT 'raw_payments', CAST(count(*) AS BIGINT) FROM raw_payments
UNION ALL SELECT 'risk_bands', CAST(count(*) AS BIGINT) FROM risk_bands
