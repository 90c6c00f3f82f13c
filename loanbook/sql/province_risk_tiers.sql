SELECT * FROM (
    WITH p AS (
        SELECT
            b.province_code,
            CAST((20000 * count(*) FILTER (WHERE a.is_delinquent) + count(*)) // (2 * count(*)) AS BIGINT)
                AS rate_cents
        FROM stg_accounts AS a
        INNER JOIN stg_borrowers AS b ON a.borrower_id = b.borrower_id
        GROUP BY b.province_code
    ),
    m AS (SELECT max(rate_cents) AS top FROM p)
    SELECT p.province_code,
        CAST(p.rate_cents AS DOUBLE) / 100 AS delinquency_rate_pct,
        CASE WHEN p.rate_cents >= 3000 THEN 'red' WHEN p.rate_cents >= 2200 THEN 'amber' ELSE 'green' END AS tier,
        CASE WHEN m.top = 0 OR m.top IS NULL THEN 0.0
            ELSE CAST((2000 * p.rate_cents + m.top) // (2 * m.top) AS DOUBLE) / 10 END AS pct_of_max
    FROM p, m
)
