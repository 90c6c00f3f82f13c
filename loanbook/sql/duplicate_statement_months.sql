SELECT account_id, statement_month,
    CAST(count(*) AS BIGINT) AS statement_rows,
    CAST(count(DISTINCT balance_id) AS BIGINT) AS distinct_balance_ids,
    CAST(count(DISTINCT snapshot_month) AS BIGINT) AS distinct_dates,
    CAST(count(DISTINCT statement_balance_cad) AS BIGINT) AS distinct_balances
FROM (SELECT *, CAST(date_trunc('month', snapshot_month) AS DATE) AS statement_month FROM stg_monthly_balances)
GROUP BY account_id, statement_month
HAVING count(*) >= 2
