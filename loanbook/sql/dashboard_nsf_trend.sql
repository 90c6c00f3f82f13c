SELECT
    strftime(payment_month, '%Y-%m') AS month,
    CAST(count(*) AS BIGINT) AS total_payments,
    CAST(count(*) FILTER (WHERE is_nsf_return) AS BIGINT) AS nsf_count,
    CAST((200000 * count(*) FILTER (WHERE is_nsf_return) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS nsf_rate_pct
FROM stg_payments
WHERE payment_month >= DATE '2023-01-01'
GROUP BY 1
