SELECT
    coalesce(cur.month, CAST(prv.month + INTERVAL 1 MONTH AS DATE)) AS month,
    coalesce(prv.stage, 'none') AS from_stage,
    coalesce(cur.stage, 'none') AS to_stage,
    count(*) AS accounts,
    sum(coalesce(prv.statement_balance_cad, 0)) AS opening_balance_cad,
    sum(coalesce(cur.statement_balance_cad, 0)) AS closing_balance_cad
FROM monthly_statements AS cur
FULL JOIN monthly_statements AS prv
    ON prv.account_id = cur.account_id AND cur.month = CAST(prv.month + INTERVAL 1 MONTH AS DATE)
WHERE coalesce(cur.month, CAST(prv.month + INTERVAL 1 MONTH AS DATE)) <= (SELECT max(month) FROM monthly_statements)
GROUP BY ALL
