SELECT 'staged_borrowers' AS table_name, 'province_code' AS column_name, province_code AS value,
    CAST(count(*) AS BIGINT) AS occurrences
FROM stg_borrowers
WHERE province_code IS NOT NULL
    AND province_code NOT IN ('ON', 'BC', 'AB', 'QC', 'MB', 'SK', 'NS', 'NB', 'NL', 'PE', 'NT', 'YT', 'NU')
GROUP BY province_code
UNION ALL
SELECT 'staged_borrowers', 'credit_score_band', credit_score_band, CAST(count(*) AS BIGINT)
FROM stg_borrowers
WHERE credit_score_band IS NOT NULL AND credit_score_band NOT IN ('poor', 'fair', 'good', 'very_good', 'excellent')
GROUP BY credit_score_band
UNION ALL
SELECT 'staged_accounts', 'delinquency_bucket', CAST(delinquency_bucket AS VARCHAR), CAST(count(*) AS BIGINT)
FROM stg_accounts
WHERE delinquency_bucket IS NOT NULL AND delinquency_bucket NOT IN (-99, -1, 0, 1, 2, 3, 4)
GROUP BY delinquency_bucket
UNION ALL
SELECT 'staged_payments', 'payment_status', payment_status, CAST(count(*) AS BIGINT)
FROM stg_payments
WHERE payment_status IS NOT NULL AND payment_status NOT IN ('settled', 'returned', 'pending')
GROUP BY payment_status
