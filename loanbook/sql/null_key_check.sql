SELECT 'raw_borrowers' AS table_name, 'borrower_id' AS column_name, CAST(count(*) FILTER (WHERE borrower_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_borrowers
UNION ALL
SELECT 'raw_borrowers' AS table_name, 'province_code' AS column_name, CAST(count(*) FILTER (WHERE province_code IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_borrowers
UNION ALL
SELECT 'raw_borrowers' AS table_name, 'onboarded_at' AS column_name, CAST(count(*) FILTER (WHERE onboarded_at IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_borrowers
UNION ALL
SELECT 'raw_borrowers' AS table_name, 'credit_score_band' AS column_name, CAST(count(*) FILTER (WHERE credit_score_band IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_borrowers
UNION ALL
SELECT 'raw_borrowers' AS table_name, 'is_active' AS column_name, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_borrowers
UNION ALL
SELECT 'raw_accounts' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_accounts' AS table_name, 'borrower_id' AS column_name, CAST(count(*) FILTER (WHERE borrower_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_accounts' AS table_name, 'product_type' AS column_name, CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_accounts' AS table_name, 'opened_at' AS column_name, CAST(count(*) FILTER (WHERE opened_at IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_accounts' AS table_name, 'closed_at' AS column_name, CAST(count(*) FILTER (WHERE closed_at IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_accounts' AS table_name, 'credit_limit_cad' AS column_name, CAST(count(*) FILTER (WHERE credit_limit_cad IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_accounts' AS table_name, 'account_status' AS column_name, CAST(count(*) FILTER (WHERE account_status IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_accounts' AS table_name, 'cycle_due_day' AS column_name, CAST(count(*) FILTER (WHERE cycle_due_day IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_accounts
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'balance_id' AS column_name, CAST(count(*) FILTER (WHERE balance_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'snapshot_month' AS column_name, CAST(count(*) FILTER (WHERE snapshot_month IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'statement_balance_cad' AS column_name, CAST(count(*) FILTER (WHERE statement_balance_cad IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'credit_limit_cad' AS column_name, CAST(count(*) FILTER (WHERE credit_limit_cad IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'utilization_rate' AS column_name, CAST(count(*) FILTER (WHERE utilization_rate IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'minimum_payment_cad' AS column_name, CAST(count(*) FILTER (WHERE minimum_payment_cad IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'amount_paid_cad' AS column_name, CAST(count(*) FILTER (WHERE amount_paid_cad IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'days_past_due' AS column_name, CAST(count(*) FILTER (WHERE days_past_due IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_monthly_balances' AS table_name, 'received_at' AS column_name, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_monthly_balances
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_date' AS column_name, CAST(count(*) FILTER (WHERE payment_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_amount_cad' AS column_name, CAST(count(*) FILTER (WHERE payment_amount_cad IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_status' AS column_name, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'received_at' AS column_name, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'reference_note' AS column_name, CAST(count(*) FILTER (WHERE reference_note IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_payments
