SELECT * FROM (
    WITH t AS (SELECT * FROM raw_payments WHERE received_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'),
    u AS (SELECT * FROM raw_payments WHERE received_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00')
    SELECT payment_id, account_id, payment_date, CAST(payment_amount_cad AS DECIMAL(12, 2)) AS payment_amount_cad,
        lower(payment_method) AS payment_method, lower(payment_status) AS payment_status,
        lower(payment_status) = 'settled' AS is_settled, lower(payment_status) = 'returned' AS is_returned,
        lower(payment_status) = 'pending' AS is_pending,
        lower(payment_status) = 'returned' AND lower(payment_method) = 'eft' AS is_nsf_return,
        CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
        TIMESTAMP '2025-04-30 00:00:00' AS _loaded_at
    FROM (
        SELECT * FROM t
        WHERE payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM u WHERE u.payment_id = t.payment_id)
        UNION ALL
        SELECT * FROM u WHERE payment_id IS NOT NULL
    )
)
