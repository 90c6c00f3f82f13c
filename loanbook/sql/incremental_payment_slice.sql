SELECT * FROM stg_payments
WHERE payment_date >= (
    SELECT max(p.payment_date)
    FROM raw_payments AS p
    WHERE p.payment_id IS NOT NULL AND p.received_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
) - INTERVAL 3 DAY
