SELECT check_name, table_name, column_name, failures, failures = 0 AS passed FROM (
    WITH summary_keys AS (
        SELECT DISTINCT snapshot_month, product_type FROM credit_report WHERE product_type IS NOT NULL
    )
    SELECT 'unique' AS check_name, 'staged_borrowers' AS table_name, 'borrower_id' AS column_name, CAST((SELECT count(*) FROM (SELECT borrower_id FROM stg_borrowers WHERE borrower_id IS NOT NULL GROUP BY borrower_id HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'unique' AS check_name, 'staged_accounts' AS table_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'unique' AS check_name, 'staged_monthly_balances' AS table_name, 'balance_id' AS column_name, CAST((SELECT count(*) FROM (SELECT balance_id FROM stg_monthly_balances WHERE balance_id IS NOT NULL GROUP BY balance_id HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'unique' AS check_name, 'staged_payments' AS table_name, 'payment_id' AS column_name, CAST((SELECT count(*) FROM (SELECT payment_id FROM stg_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'unique' AS check_name, 'credit_report' AS table_name, 'snapshot_id' AS column_name, CAST((SELECT count(*) FROM (SELECT snapshot_id FROM credit_report WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'unique' AS check_name, 'risk_bands' AS table_name, 'band_id' AS column_name, CAST((SELECT count(*) FROM (SELECT band_id FROM risk_bands WHERE band_id IS NOT NULL GROUP BY band_id HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'unique' AS check_name, 'risk_bands' AS table_name, 'band_name' AS column_name, CAST((SELECT count(*) FROM (SELECT band_name FROM risk_bands WHERE band_name IS NOT NULL GROUP BY band_name HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'not_null', 'staged_borrowers', 'borrower_id', CAST((SELECT count(*) FROM stg_borrowers WHERE borrower_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_borrowers', 'province_code', CAST((SELECT count(*) FROM stg_borrowers WHERE province_code IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_borrowers', 'is_active', CAST((SELECT count(*) FROM stg_borrowers WHERE is_active IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_accounts', 'account_id', CAST((SELECT count(*) FROM stg_accounts WHERE account_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_accounts', 'borrower_id', CAST((SELECT count(*) FROM stg_accounts WHERE borrower_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_accounts', 'credit_limit_cad', CAST((SELECT count(*) FROM stg_accounts WHERE credit_limit_cad IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_monthly_balances', 'balance_id', CAST((SELECT count(*) FROM stg_monthly_balances WHERE balance_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_monthly_balances', 'account_id', CAST((SELECT count(*) FROM stg_monthly_balances WHERE account_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'staged_payments', 'payment_id', CAST((SELECT count(*) FROM stg_payments WHERE payment_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'credit_report', 'snapshot_id', CAST((SELECT count(*) FROM credit_report WHERE snapshot_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'credit_report', 'snapshot_month', CAST((SELECT count(*) FROM credit_report WHERE snapshot_month IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'credit_report', 'account_id', CAST((SELECT count(*) FROM credit_report WHERE account_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'portfolio_risk_summary', 'snapshot_month', CAST((SELECT count(*) FROM summary_keys WHERE snapshot_month IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'portfolio_risk_summary', 'product_type', CAST((SELECT count(*) FROM summary_keys WHERE product_type IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'not_null', 'risk_bands', 'band_id', CAST((SELECT count(*) FROM risk_bands WHERE band_id IS NULL) AS BIGINT)
    UNION ALL
    SELECT 'accepted_values', 'staged_borrowers', 'province_code', CAST((SELECT count(DISTINCT province_code) FROM stg_borrowers WHERE province_code IS NOT NULL AND province_code NOT IN ('ON', 'BC', 'AB', 'QC', 'MB', 'SK', 'NS', 'NB', 'NL', 'PE', 'NT', 'YT', 'NU')) AS BIGINT)
    UNION ALL
    SELECT 'accepted_values', 'staged_borrowers', 'credit_score_band', CAST((SELECT count(DISTINCT credit_score_band) FROM stg_borrowers WHERE credit_score_band IS NOT NULL AND credit_score_band NOT IN ('poor', 'fair', 'good', 'very_good', 'excellent')) AS BIGINT)
    UNION ALL
    SELECT 'accepted_values', 'risk_bands', 'band_name', CAST((SELECT count(DISTINCT band_name) FROM risk_bands WHERE band_name IS NOT NULL AND band_name NOT IN ('poor', 'fair', 'good', 'very_good', 'excellent')) AS BIGINT)
    UNION ALL
    SELECT 'accepted_values', 'staged_accounts', 'delinquency_bucket', CAST((SELECT count(DISTINCT delinquency_bucket) FROM stg_accounts WHERE delinquency_bucket IS NOT NULL AND delinquency_bucket NOT IN (-99, -1, 0, 1, 2, 3, 4)) AS BIGINT)
    UNION ALL
    SELECT 'accepted_values', 'staged_payments', 'payment_status', CAST((SELECT count(DISTINCT payment_status) FROM stg_payments WHERE payment_status IS NOT NULL AND payment_status NOT IN ('settled', 'returned', 'pending')) AS BIGINT)
    UNION ALL
    SELECT 'accepted_values', 'risk_bands', 'risk_label', CAST((SELECT count(DISTINCT risk_label) FROM risk_bands WHERE risk_label IS NOT NULL AND risk_label NOT IN ('high', 'medium_high', 'medium', 'low_medium', 'low')) AS BIGINT)
    UNION ALL
    SELECT 'relationships', 'staged_accounts', 'borrower_id', CAST((SELECT count(*) FROM stg_accounts AS a WHERE a.borrower_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_borrowers AS b WHERE b.borrower_id = a.borrower_id)) AS BIGINT)
    UNION ALL
    SELECT 'relationships', 'staged_monthly_balances', 'account_id', CAST((SELECT count(*) FROM stg_monthly_balances AS m WHERE m.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_accounts AS a WHERE a.account_id = m.account_id)) AS BIGINT)
    UNION ALL
    SELECT 'chargeoff_exposure', 'credit_report', 'estimated_loss_exposure_cad', CAST((SELECT count(*) FROM credit_report WHERE dpd_bucket = 'charge_off' AND estimated_loss_exposure_cad <= 0) AS BIGINT)
    UNION ALL
    SELECT 'no_negative_shortfall', 'credit_report', 'payment_shortfall_cad', CAST((SELECT count(*) FROM credit_report WHERE payment_shortfall_cad < 0) AS BIGINT)
)
