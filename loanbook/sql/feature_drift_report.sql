SELECT g.feature, g.month,
    sum((greatest(coalesce(c.share, 0), 0.0001) - greatest(coalesce(g.share, 0), 0.0001))
        * ln(greatest(coalesce(c.share, 0), 0.0001) / greatest(coalesce(g.share, 0), 0.0001))) AS stability_index,
    coalesce(max(c.share) FILTER (WHERE g.bin = 'missing'), 0) AS null_share
FROM (
    SELECT m.feature, m.month, b.bin, l.share
    FROM (SELECT DISTINCT feature, month FROM feature_bins WHERE month IS NOT NULL) AS m
    INNER JOIN (SELECT DISTINCT feature, bin FROM feature_bins) AS b ON b.feature = m.feature
    LEFT JOIN feature_bins AS l ON l.feature = b.feature AND l.bin = b.bin AND l.month IS NULL
    WHERE EXISTS (SELECT 1 FROM feature_bins WHERE month IS NULL)
) AS g
LEFT JOIN feature_bins AS c ON c.feature = g.feature AND c.bin = g.bin AND c.month = g.month
GROUP BY g.feature, g.month
