, numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY account_id ORDER BY month) AS n,
        max(month) OVER (PARTITION BY account_id) AS last_statement
    FROM monthly_statements
),
late AS (
    SELECT *, n - row_number() OVER (PARTITION BY account_id ORDER BY month) AS episode
    FROM numbered WHERE days_past_due > 0
),
episodes AS (
    SELECT
        account_id, min(month) AS first_month, max(month) AS last_month, count(*) AS statements,
        max(days_past_due) AS max_days_past_due, max(n) AS last_n, max(last_statement) AS last_statement
    FROM late GROUP BY account_id, episode
)
SELECT
    e.account_id,
    e.first_month,
    e.last_month,
    e.statements,
    e.max_days_past_due,
    CASE
        WHEN e.max_days_past_due > 180 THEN 'charged_off'
        WHEN e.last_month = e.last_statement THEN 'open'
        WHEN (SELECT f.days_past_due FROM numbered AS f WHERE f.account_id = e.account_id AND f.n = e.last_n + 1) = 0 THEN 'cured'
        ELSE 'unclear'
    END AS outcome,
    CAST(date_diff('month', lag(e.last_month) OVER (PARTITION BY e.account_id ORDER BY e.first_month), e.first_month) AS INTEGER)
        AS months_since_previous
FROM episodes AS e
