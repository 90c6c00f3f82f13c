SELECT * FROM (
    WITH r AS (SELECT * FROM credit_report WHERE product_type IS NOT NULL),
    a AS (
        SELECT
            snapshot_month, product_type, dpd_bucket,
            CAST(count(DISTINCT account_id) AS BIGINT) AS account_count,
            CAST(sum(statement_balance_cad) AS DECIMAL(38, 2)) AS total_balance_cad,
            avg(CAST(utilization_rate AS DOUBLE)) AS avg_utilization_rate,
            CAST(count(*) FILTER (WHERE roll_direction = 'roll_worse') AS BIGINT) AS accounts_rolled_worse,
            CAST(count(*) FILTER (WHERE roll_direction = 'roll_better') AS BIGINT) AS accounts_rolled_better,
            CAST(count(*) FILTER (WHERE roll_direction = 'stable') AS BIGINT) AS accounts_stable,
            count(*) FILTER (WHERE paid_at_least_minimum) / count(*) AS pct_paid_minimum,
            count(*) FILTER (WHERE paid_in_full) / count(*) AS pct_paid_full,
            count(*) FILTER (WHERE made_no_payment) / count(*) AS pct_no_payment,
            CAST(sum(monthly_return_count) AS DOUBLE) / count(*) AS avg_nsf_per_account,
            CAST(count(*) FILTER (WHERE is_high_nsf_risk) AS BIGINT) AS high_nsf_risk_accounts,
            CAST(sum(estimated_loss_exposure_cad) AS DECIMAL(38, 2)) AS total_estimated_loss_cad,
            CAST(sum(payment_shortfall_cad) AS DECIMAL(38, 2)) AS total_payment_shortfall_cad,
            CAST(count(*) FILTER (WHERE is_thin_file) AS BIGINT) AS thin_file_account_count
        FROM r GROUP BY snapshot_month, product_type, dpd_bucket
    ),
    t AS (
        SELECT snapshot_month, product_type,
            CAST(count(DISTINCT account_id) AS BIGINT) AS total_accounts,
            CAST(sum(statement_balance_cad) AS DECIMAL(38, 2)) AS portfolio_total_balance_cad
        FROM r GROUP BY snapshot_month, product_type
    )
    SELECT a.*, t.total_accounts, t.portfolio_total_balance_cad,
        CASE WHEN t.total_accounts = 0 OR t.total_accounts IS NULL THEN 0.0
            ELSE CAST(a.account_count AS DOUBLE) / t.total_accounts END AS pct_of_portfolio_by_count,
        CASE WHEN t.portfolio_total_balance_cad = 0 OR t.portfolio_total_balance_cad IS NULL THEN 0.0
            ELSE CAST(a.total_balance_cad AS DOUBLE) / CAST(t.portfolio_total_balance_cad AS DOUBLE) END
            AS pct_of_portfolio_by_balance,
        CASE WHEN a.account_count = 0 THEN 0.0
            ELSE CAST(a.accounts_rolled_worse AS DOUBLE) / a.account_count END AS roll_worse_rate,
        CASE WHEN a.total_balance_cad = 0 OR a.total_balance_cad IS NULL THEN 0.0
            ELSE CAST(a.total_estimated_loss_cad AS DOUBLE) / CAST(a.total_balance_cad AS DOUBLE) END AS ecl_rate
    FROM a INNER JOIN t ON a.snapshot_month = t.snapshot_month AND a.product_type = t.product_type
)
