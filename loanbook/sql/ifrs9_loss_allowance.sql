, reporting AS (SELECT DATE '2025-04-01' AS month),
past AS (
    SELECT
        s.dpd_bucket,
        EXISTS (
            SELECT 1 FROM monthly_statements AS n
            WHERE n.account_id = s.account_id AND n.dpd_bucket = 'charge_off'
                AND n.month > s.month AND n.month <= s.month + CASE s.stage WHEN 'stage_1' THEN INTERVAL 12 MONTH ELSE INTERVAL 24 MONTH END
        ) AS ended
    FROM monthly_statements AS s, reporting AS r
    WHERE s.month + CASE s.stage WHEN 'stage_1' THEN INTERVAL 12 MONTH ELSE INTERVAL 24 MONTH END <= r.month
),
shares AS (SELECT dpd_bucket, count(*) FILTER (WHERE ended) / count(*) AS share FROM past GROUP BY dpd_bucket),
chances AS (
    SELECT
        s.*,
        CASE WHEN s.dpd_bucket = 'charge_off' THEN 1.0 WHEN s.stage <> 'unstaged' THEN p.share END AS chance
    FROM monthly_statements AS s
    INNER JOIN reporting AS r ON s.month = r.month
    LEFT JOIN shares AS p ON p.dpd_bucket = s.dpd_bucket
)
SELECT
    account_id,
    stage,
    dpd_bucket,
    statement_balance_cad AS balance_cad,
    CAST(chance AS DOUBLE) AS charge_off_probability,
    CAST(statement_balance_cad AS DOUBLE) * 0.85 * CAST(chance AS DOUBLE) AS expected_loss_cad
FROM chances
