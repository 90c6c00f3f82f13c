SELECT * FROM (
    WITH v AS (
        SELECT account_id, dpd_bucket,
            CAST(date_trunc('quarter', account_opened_at) AS DATE) AS vintage_quarter,
            CAST(12 * (year(snapshot_month) - year(account_opened_at)) + month(snapshot_month) - month(account_opened_at)
                AS INTEGER) AS mob
        FROM credit_report
    ),
    kept AS (SELECT * FROM v WHERE mob BETWEEN 0 AND 24),
    cohort AS (
        SELECT vintage_quarter, CAST(count(DISTINCT account_id) AS BIGINT) AS cohort_accounts, max(mob) AS max_mob
        FROM kept GROUP BY vintage_quarter
    ),
    firsts AS (
        SELECT vintage_quarter, account_id, min(mob) AS first_mob
        FROM kept WHERE dpd_bucket = 'charge_off' GROUP BY vintage_quarter, account_id
    ),
    grid AS (
        SELECT c.vintage_quarter, c.cohort_accounts, CAST(g.m AS INTEGER) AS mob
        FROM cohort AS c, LATERAL (SELECT unnest(range(0, c.max_mob + 1)) AS m) AS g
    )
    SELECT g.vintage_quarter, g.mob, g.cohort_accounts,
        CAST((SELECT count(*) FROM firsts AS f WHERE f.vintage_quarter = g.vintage_quarter AND f.first_mob <= g.mob)
            AS BIGINT) AS cumulative_charged_off,
        CAST((SELECT count(*) FROM firsts AS f WHERE f.vintage_quarter = g.vintage_quarter AND f.first_mob <= g.mob)
            AS DOUBLE) / g.cohort_accounts AS cumulative_co_rate
    FROM grid AS g
)
