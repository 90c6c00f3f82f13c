SELECT
    payment_month,
    CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE arrival >= payment_month + INTERVAL 2 MONTH) AS BIGINT) AS late_rows,
    CAST(count(*) FILTER (WHERE arrival >= payment_month + INTERVAL 5 MONTH) AS BIGINT) AS beyond_horizon_rows,
    CAST(max(arrival - payment_date) AS INTEGER) AS max_delay_days
FROM (
    SELECT payment_date,
        CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
        CAST(timezone('UTC', received_at) AS DATE) AS arrival
    FROM raw_payments
    WHERE payment_id IS NOT NULL AND payment_date IS NOT NULL
)
GROUP BY payment_month
