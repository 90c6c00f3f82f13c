SELECT month, from_bucket, to_bucket, transitions,
    CAST(sum(transitions) OVER (PARTITION BY month, from_bucket) AS BIGINT) AS from_total,
    CAST(transitions AS DOUBLE) / sum(transitions) OVER (PARTITION BY month, from_bucket) AS transition_rate
FROM (
    SELECT CAST(date_trunc('month', snapshot_month) AS DATE) AS month, prev_dpd_bucket AS from_bucket,
        dpd_bucket AS to_bucket, CAST(count(*) AS BIGINT) AS transitions
    FROM features WHERE prev_dpd_bucket IS NOT NULL GROUP BY 1, 2, 3
)
