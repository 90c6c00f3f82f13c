SELECT month, dimension, segment,
    CAST(round(round((share_now - share_then) * ((coalesce(rate_now, rate_then) + coalesce(rate_then, rate_now)) / 2
        - (all_now + all_then) / 2), 13), 6) AS DECIMAL(10, 6)) AS weight_effect,
    CAST(round(round((coalesce(rate_now, rate_then) - coalesce(rate_then, rate_now)) * (share_now + share_then) / 2, 13), 6)
        AS DECIMAL(10, 6)) AS rate_effect,
    CAST(round(round(all_now - all_then, 13), 6) AS DECIMAL(10, 6)) AS overall_change
FROM (
    SELECT coalesce(n.month, t.next_year) AS month, coalesce(n.dimension, t.dimension) AS dimension,
        coalesce(n.segment, t.segment) AS segment,
        coalesce(n.share, 0) AS share_now, coalesce(t.share, 0) AS share_then, n.rate AS rate_now, t.rate AS rate_then
    FROM segment_rates AS n
    FULL JOIN segment_rates AS t
        ON t.dimension = n.dimension AND t.segment IS NOT DISTINCT FROM n.segment AND t.next_year = n.month
)
INNER JOIN (SELECT DISTINCT month, overall AS all_now FROM segment_rates) USING (month)
INNER JOIN (SELECT DISTINCT next_year AS month, overall AS all_then FROM segment_rates) USING (month)
