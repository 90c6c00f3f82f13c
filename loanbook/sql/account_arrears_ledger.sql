SELECT account_id, month, minimum_due_cad, settled_cad, arrears_cad,
    CAST(n - coalesce(max(n) FILTER (WHERE arrears_cad = 0) OVER (PARTITION BY account_id ORDER BY month), 0) AS INTEGER)
        AS months_in_arrears,
    days_past_due,
    CASE WHEN days_past_due >= 0 THEN (arrears_cad > 0) = (days_past_due > 0) END AS agrees
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY month) AS n,
        list_reduce(
            list(minimum_due_cad - settled_cad) OVER (PARTITION BY account_id ORDER BY month),
            lambda arrears, unpaid: greatest(0, arrears + unpaid),
            CAST(0 AS DECIMAL(38, 2))
        ) AS arrears_cad
    FROM (
        SELECT r.account_id, r.month, coalesce(s.minimum_payment_cad, 0) AS minimum_due_cad,
            CAST(coalesce(p.settled_cad, 0) AS DECIMAL(38, 2)) AS settled_cad, s.days_past_due
        FROM (
            SELECT account_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
            FROM monthly_statements
            GROUP BY account_id
        ) AS r
        LEFT JOIN monthly_statements AS s ON s.account_id = r.account_id AND s.month = r.month
        LEFT JOIN settled_by_month AS p ON p.account_id = r.account_id AND p.month = r.month
    )
)
