SELECT *, CAST(sum(transitions) OVER source AS BIGINT) AS from_total,
    CAST(transitions AS DOUBLE) / sum(transitions) OVER source AS transition_rate
FROM (
    SELECT CAST(date_trunc('month', snapshot_month) AS DATE) AS month, product_type, prev_dpd_bucket AS from_bucket,
        dpd_bucket AS to_bucket, CAST(count(*) AS BIGINT) AS transitions
    FROM features WHERE prev_dpd_bucket IS NOT NULL GROUP BY ALL
)
WINDOW source AS (PARTITION BY month, product_type, from_bucket)
