SELECT payment_month, payment_method,
    CAST(count(*) AS BIGINT) AS attempts,
    CAST(count(*) FILTER (WHERE is_returned) AS BIGINT) AS returned,
    CAST(count(*) FILTER (WHERE is_returned) AS DOUBLE) / count(*) AS return_rate
FROM stg_payments WHERE payment_month IS NOT NULL
GROUP BY payment_month, payment_method
