SELECT
    vintage_quarter, mob,
    CAST(count(DISTINCT account_id) AS BIGINT) AS accounts_in_cohort,
    CAST(count(*) FILTER (WHERE dpd_bucket = 'charge_off') AS BIGINT) AS charged_off_count,
    CAST(sum(CASE WHEN dpd_bucket = 'charge_off' THEN estimated_loss_exposure_cad ELSE 0 END) AS DECIMAL(38, 2))
        AS cumulative_loss_cad,
    CAST(sum(statement_balance_cad) AS DECIMAL(38, 2)) AS cohort_balance_cad,
    CASE WHEN sum(statement_balance_cad) = 0 OR sum(statement_balance_cad) IS NULL THEN 0.0
        ELSE CAST(sum(CASE WHEN dpd_bucket = 'charge_off' THEN estimated_loss_exposure_cad ELSE 0 END) AS DOUBLE)
            / CAST(sum(statement_balance_cad) AS DOUBLE) END AS cumulative_co_rate
FROM (
    SELECT *,
        CAST(date_trunc('quarter', account_opened_at) AS DATE) AS vintage_quarter,
        CAST(12 * (year(snapshot_month) - year(account_opened_at)) + month(snapshot_month) - month(account_opened_at)
            AS INTEGER) AS mob
    FROM credit_report
) WHERE mob BETWEEN 0 AND 24
GROUP BY vintage_quarter, mob
