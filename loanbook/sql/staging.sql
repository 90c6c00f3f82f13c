-- Staged feeds, features and the monthly report as DuckDB CTEs, for as_of
-- 2025-04-30, run time 2025-04-30 00:00 UTC and run id 'manual'.
WITH
stg_borrowers AS (
    SELECT
        borrower_id,
        upper(province_code) AS province_code,
        onboarded_at,
        lower(credit_score_band) AS credit_score_band,
        is_active,
        CAST(DATE '2025-04-30' - onboarded_at AS BIGINT) AS days_since_onboarding,
        coalesce(DATE '2025-04-30' - onboarded_at < 90, false) AS is_thin_file,
        TIMESTAMP '2025-04-30 00:00:00' AS _loaded_at
    FROM raw_borrowers
    WHERE borrower_id IS NOT NULL
),
stg_accounts AS (
    SELECT
        account_id,
        borrower_id,
        upper(product_type) AS product_type,
        opened_at,
        CAST(nullif(closed_at, '') AS DATE) AS closed_at,
        CAST(credit_limit_cad AS DECIMAL(12, 2)) AS credit_limit_cad,
        lower(account_status) AS account_status,
        cycle_due_day,
        CAST(
            12 * (year(coalesce(CAST(nullif(closed_at, '') AS DATE), DATE '2025-04-30')) - year(opened_at))
            + month(coalesce(CAST(nullif(closed_at, '') AS DATE), DATE '2025-04-30')) - month(opened_at)
            AS BIGINT
        ) AS account_age_months,
        CAST(CASE lower(account_status)
            WHEN 'current' THEN 0
            WHEN 'delinquent_30' THEN 1
            WHEN 'delinquent_60' THEN 2
            WHEN 'delinquent_90' THEN 3
            WHEN 'charged_off' THEN 4
            WHEN 'closed' THEN -1
            ELSE -99
        END AS INTEGER) AS delinquency_bucket,
        lower(account_status) IN ('delinquent_30', 'delinquent_60', 'delinquent_90', 'charged_off') AS is_delinquent,
        lower(account_status) = 'charged_off' AS is_charged_off,
        TIMESTAMP '2025-04-30 00:00:00' AS _loaded_at
    FROM raw_accounts
    WHERE account_id IS NOT NULL AND borrower_id IS NOT NULL
),
stg_monthly_balances AS (
    SELECT
        balance_id,
        account_id,
        snapshot_month,
        CAST(statement_balance_cad AS DECIMAL(12, 2)) AS statement_balance_cad,
        CAST(credit_limit_cad AS DECIMAL(12, 2)) AS credit_limit_cad,
        CAST(utilization_rate AS DECIMAL(6, 4)) AS utilization_rate,
        CAST(minimum_payment_cad AS DECIMAL(12, 2)) AS minimum_payment_cad,
        CAST(amount_paid_cad AS DECIMAL(12, 2)) AS amount_paid_cad,
        days_past_due,
        CAST(amount_paid_cad AS DECIMAL(12, 2)) >= CAST(minimum_payment_cad AS DECIMAL(12, 2)) AS paid_at_least_minimum,
        CAST(amount_paid_cad AS DECIMAL(12, 2)) >= CAST(statement_balance_cad AS DECIMAL(12, 2)) AS paid_in_full,
        CAST(amount_paid_cad AS DECIMAL(12, 2)) = 0 AS made_no_payment,
        CASE
            WHEN days_past_due IS NULL OR days_past_due < 0 THEN 'unknown'
            WHEN days_past_due = 0 THEN 'current'
            WHEN days_past_due <= 30 THEN 'dpd_1_30'
            WHEN days_past_due <= 60 THEN 'dpd_31_60'
            WHEN days_past_due <= 90 THEN 'dpd_61_90'
            WHEN days_past_due <= 180 THEN 'dpd_91_180'
            ELSE 'charge_off'
        END AS dpd_bucket,
        CAST(year(snapshot_month) * 100 + month(snapshot_month) AS INTEGER) AS snapshot_month_key,
        TIMESTAMP '2025-04-30 00:00:00' AS _loaded_at
    FROM raw_monthly_balances
    WHERE balance_id IS NOT NULL AND account_id IS NOT NULL AND snapshot_month IS NOT NULL
),
stg_payments AS (
    SELECT
        payment_id,
        account_id,
        payment_date,
        CAST(payment_amount_cad AS DECIMAL(12, 2)) AS payment_amount_cad,
        lower(payment_method) AS payment_method,
        lower(payment_status) AS payment_status,
        lower(payment_status) = 'settled' AS is_settled,
        lower(payment_status) = 'returned' AS is_returned,
        lower(payment_status) = 'pending' AS is_pending,
        lower(payment_status) = 'returned' AND lower(payment_method) = 'eft' AS is_nsf_return,
        CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
        TIMESTAMP '2025-04-30 00:00:00' AS _loaded_at
    FROM raw_payments
    WHERE payment_id IS NOT NULL
),
payment_rollup AS (
    SELECT
        account_id,
        payment_month,
        CAST(sum(CASE WHEN is_settled THEN payment_amount_cad ELSE 0 END) AS DECIMAL(38, 2)) AS settled_amount,
        CAST(count(*) FILTER (WHERE is_returned) AS BIGINT) AS return_count,
        CAST(count(*) FILTER (WHERE is_nsf_return) AS BIGINT) AS nsf_count,
        CAST(count(*) AS BIGINT) AS total_payment_attempts
    FROM stg_payments
    GROUP BY account_id, payment_month
),
payment_rollup_trailing AS (
    SELECT
        *,
        CAST(sum(nsf_count) OVER (
            PARTITION BY account_id, payment_month IS NULL
            ORDER BY payment_month
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW
        ) AS BIGINT) AS nsf_trailing_3m
    FROM payment_rollup
),
lagged_balances AS (
    SELECT
        b.*,
        lag(balance_id) OVER w AS prev_balance_id,
        lag(dpd_bucket) OVER w AS prev_dpd_bucket,
        lag(days_past_due) OVER w AS prev_days_past_due,
        lag(utilization_rate) OVER w AS prev_utilization_rate
    FROM stg_monthly_balances AS b
    WINDOW w AS (
        PARTITION BY account_id
        ORDER BY snapshot_month, balance_id, statement_balance_cad NULLS FIRST, credit_limit_cad NULLS FIRST,
            utilization_rate NULLS FIRST, minimum_payment_cad NULLS FIRST, amount_paid_cad NULLS FIRST,
            days_past_due NULLS FIRST
    )
),
features AS (
    SELECT
        l.balance_id,
        l.account_id,
        a.borrower_id,
        l.snapshot_month,
        l.snapshot_month_key,
        a.product_type,
        a.opened_at,
        a.account_age_months,
        a.account_status,
        l.statement_balance_cad,
        l.credit_limit_cad,
        l.utilization_rate,
        l.minimum_payment_cad,
        l.days_past_due,
        l.dpd_bucket,
        l.prev_dpd_bucket,
        l.prev_days_past_due,
        CASE
            WHEN l.prev_balance_id IS NULL THEN 'new_account'
            WHEN l.days_past_due > coalesce(l.prev_days_past_due, 0) THEN 'roll_worse'
            WHEN l.days_past_due < coalesce(l.prev_days_past_due, 0) THEN 'roll_better'
            ELSE 'stable'
        END AS roll_direction,
        l.paid_at_least_minimum,
        l.paid_in_full,
        l.made_no_payment,
        CAST(coalesce(p.settled_amount, 0) AS DECIMAL(38, 2)) AS monthly_settled_amount,
        CAST(coalesce(p.return_count, 0) AS BIGINT) AS monthly_return_count,
        CAST(coalesce(p.nsf_trailing_3m, 0) AS BIGINT) AS nsf_trailing_3m,
        CAST(l.utilization_rate - coalesce(l.prev_utilization_rate, l.utilization_rate) AS DECIMAL(7, 4))
            AS utilization_delta_mom
    FROM lagged_balances AS l
    INNER JOIN stg_accounts AS a ON l.account_id = a.account_id
    LEFT JOIN payment_rollup_trailing AS p
        ON p.account_id = l.account_id AND p.payment_month = CAST(date_trunc('month', l.snapshot_month) AS DATE)
),
credit_report AS (
    SELECT
        md5(f.account_id || '|' || CAST(f.snapshot_month AS VARCHAR)) AS snapshot_id,
        f.account_id,
        f.borrower_id,
        b.province_code,
        f.product_type,
        f.snapshot_month,
        f.snapshot_month_key,
        f.opened_at AS account_opened_at,
        f.account_age_months,
        f.account_status,
        f.statement_balance_cad,
        f.credit_limit_cad,
        f.utilization_rate,
        f.utilization_delta_mom,
        f.days_past_due,
        f.dpd_bucket,
        f.prev_dpd_bucket,
        f.roll_direction,
        f.paid_at_least_minimum,
        f.paid_in_full,
        f.made_no_payment,
        f.monthly_settled_amount,
        f.monthly_return_count,
        f.nsf_trailing_3m,
        rb.risk_label AS credit_score_risk_label,
        b.is_thin_file,
        f.nsf_trailing_3m >= 2 AS is_high_nsf_risk,
        CAST(greatest(0, f.minimum_payment_cad - f.monthly_settled_amount) AS DECIMAL(38, 2)) AS payment_shortfall_cad,
        CAST(CASE WHEN f.dpd_bucket = 'charge_off' THEN round(f.statement_balance_cad * 0.85, 2) ELSE 0 END
            AS DECIMAL(38, 2)) AS estimated_loss_exposure_cad,
        TIMESTAMP '2025-04-30 00:00:00' AS _loaded_at,
        'manual' AS _run_id
    FROM features AS f
    INNER JOIN stg_borrowers AS b ON f.borrower_id = b.borrower_id
    LEFT JOIN risk_bands AS rb ON b.credit_score_band = rb.band_name
),
history_source AS (
    SELECT DISTINCT
        extract_ts,
        borrower_id,
        upper(province_code) AS province_code,
        lower(credit_score_band) AS credit_score_band,
        is_active,
        coalesce(CAST(timezone('UTC', extract_ts) AS DATE) - onboarded_at < 90, false) AS is_thin_file,
        onboarded_at
    FROM borrower_extracts
    WHERE borrower_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY extract_ts, borrower_id
        ORDER BY lower(credit_score_band) DESC NULLS LAST, is_active DESC NULLS LAST,
            upper(province_code) DESC NULLS LAST, onboarded_at DESC NULLS LAST
    ) = 1
),
history_runs AS (
    SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS k
    FROM (SELECT DISTINCT extract_ts FROM history_source)
),
history_rows AS (
    SELECT s.*, r.k FROM history_source AS s INNER JOIN history_runs AS r ON s.extract_ts = r.extract_ts
),
history_starts AS (
    SELECT cur.*
    FROM history_rows AS cur
    LEFT JOIN history_rows AS prv ON prv.borrower_id = cur.borrower_id AND prv.k = cur.k - 1
    WHERE prv.borrower_id IS NULL
        OR NOT (cur.credit_score_band IS NOT DISTINCT FROM prv.credit_score_band
            AND cur.is_active IS NOT DISTINCT FROM prv.is_active)
),
history_ends AS (
    SELECT s.*,
        least(
            (SELECT min(n.k) FROM history_starts AS n WHERE n.borrower_id = s.borrower_id AND n.k > s.k),
            (SELECT min(r.k) FROM history_runs AS r WHERE r.k > s.k
                AND NOT EXISTS (SELECT 1 FROM history_rows AS h WHERE h.borrower_id = s.borrower_id AND h.k = r.k))
        ) AS end_k
    FROM history_starts AS s
),
borrower_history AS (
    SELECT
        e.borrower_id,
        e.province_code,
        e.credit_score_band,
        e.is_active,
        e.is_thin_file,
        e.onboarded_at,
        CAST(timezone('UTC', e.extract_ts) AS TIMESTAMP) AS source_updated_at,
        md5(e.borrower_id || '|' || strftime(CAST(timezone('UTC', e.extract_ts) AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'))
            AS version_id,
        CAST(timezone('UTC', e.extract_ts) AS TIMESTAMP) AS valid_from,
        CAST(timezone('UTC', r.extract_ts) AS TIMESTAMP) AS valid_to
    FROM history_ends AS e
    LEFT JOIN history_runs AS r ON r.k = e.end_k
),
statements_received AS (
    SELECT
        account_id,
        CAST(date_trunc('month', snapshot_month) AS DATE) AS month,
        balance_id,
        days_past_due,
        CAST(statement_balance_cad AS DECIMAL(12, 2)) AS statement_balance_cad,
        CAST(credit_limit_cad AS DECIMAL(12, 2)) AS credit_limit_cad,
        CAST(minimum_payment_cad AS DECIMAL(12, 2)) AS minimum_payment_cad,
        CASE
            WHEN days_past_due IS NULL OR days_past_due < 0 THEN 'unknown'
            WHEN days_past_due = 0 THEN 'current'
            WHEN days_past_due <= 30 THEN 'dpd_1_30'
            WHEN days_past_due <= 60 THEN 'dpd_31_60'
            WHEN days_past_due <= 90 THEN 'dpd_61_90'
            WHEN days_past_due <= 180 THEN 'dpd_91_180'
            ELSE 'charge_off'
        END AS dpd_bucket,
        CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at
    FROM raw_monthly_balances
    WHERE balance_id IS NOT NULL AND account_id IS NOT NULL AND snapshot_month IS NOT NULL
),
monthly_statements AS (
    SELECT
        *,
        CASE
            WHEN dpd_bucket = 'unknown' THEN 'unstaged'
            WHEN dpd_bucket IN ('current', 'dpd_1_30') THEN 'stage_1'
            WHEN dpd_bucket IN ('dpd_31_60', 'dpd_61_90') THEN 'stage_2'
            ELSE 'stage_3'
        END AS stage
    FROM statements_received
    WHERE account_id IN (SELECT account_id FROM stg_accounts WHERE borrower_id IN (SELECT borrower_id FROM stg_borrowers))
    QUALIFY row_number() OVER (
        PARTITION BY account_id, month
        ORDER BY received_at DESC, balance_id DESC, days_past_due DESC NULLS LAST,
            statement_balance_cad DESC NULLS LAST, credit_limit_cad DESC NULLS LAST, minimum_payment_cad DESC NULLS LAST
    ) = 1
),
current_payments AS (
    SELECT payment_id, account_id, payment_date, payment_amount_cad, payment_method, payment_status,
        is_settled, is_returned, is_pending, is_nsf_return, payment_month, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY payment_id
            ORDER BY received_at DESC, payment_status DESC NULLS LAST, account_id DESC NULLS LAST,
                payment_date DESC NULLS LAST, payment_amount_cad DESC NULLS LAST, payment_method DESC NULLS LAST,
                is_settled DESC NULLS LAST, is_returned DESC NULLS LAST, is_pending DESC NULLS LAST,
                is_nsf_return DESC NULLS LAST, payment_month DESC NULLS LAST
        ) AS rn
        FROM (
            SELECT payment_id, account_id, payment_date, CAST(payment_amount_cad AS DECIMAL(12, 2)) AS payment_amount_cad,
                lower(payment_method) AS payment_method, lower(payment_status) AS payment_status,
                lower(payment_status) = 'settled' AS is_settled, lower(payment_status) = 'returned' AS is_returned,
                lower(payment_status) = 'pending' AS is_pending,
                lower(payment_status) = 'returned' AND lower(payment_method) = 'eft' AS is_nsf_return,
                CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
                CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at
            FROM raw_payments WHERE payment_id IS NOT NULL
        )
    ) WHERE rn = 1
),
settled_by_month AS (
    SELECT account_id, payment_month AS month, coalesce(sum(payment_amount_cad), 0) AS settled_cad
    FROM current_payments
    WHERE is_settled
    GROUP BY account_id, payment_month
),
feature_values AS (
    -- the months up to October 2023 together have the month NULL
    SELECT CASE WHEN snapshot_month >= DATE '2023-11-01' THEN CAST(date_trunc('month', snapshot_month) AS DATE) END AS month,
        unnest([
            {'feature': 'statement_balance_cad', 'value': CAST(statement_balance_cad AS DECIMAL(24, 4)), 'name': NULL},
            {'feature': 'utilization_rate', 'value': CAST(utilization_rate AS DECIMAL(24, 4)), 'name': NULL},
            {'feature': 'utilization_delta_mom', 'value': CAST(utilization_delta_mom AS DECIMAL(24, 4)), 'name': NULL},
            {'feature': 'days_past_due', 'value': CAST(days_past_due AS DECIMAL(24, 4)), 'name': NULL},
            {'feature': 'monthly_settled_amount', 'value': CAST(monthly_settled_amount AS DECIMAL(24, 4)), 'name': NULL},
            {'feature': 'monthly_return_count', 'value': CAST(monthly_return_count AS DECIMAL(24, 4)), 'name': NULL},
            {'feature': 'nsf_trailing_3m', 'value': CAST(nsf_trailing_3m AS DECIMAL(24, 4)), 'name': NULL},
            {'feature': 'product_type', 'value': NULL, 'name': product_type},
            {'feature': 'roll_direction', 'value': NULL, 'name': roll_direction}
        ], recursive := true)
    FROM features
),
feature_bounds AS (
    SELECT DISTINCT feature, value AS bound
    FROM (
        SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS n, count(*) OVER (PARTITION BY feature) AS total
        FROM feature_values
        WHERE month IS NULL AND value IS NOT NULL
    )
    WHERE n IN ((total + 9) // 10, (2 * total + 9) // 10, (3 * total + 9) // 10, (4 * total + 9) // 10, (5 * total + 9) // 10,
        (6 * total + 9) // 10, (7 * total + 9) // 10, (8 * total + 9) // 10, (9 * total + 9) // 10)
),
feature_bins AS (
    SELECT feature, month, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature, month) AS share
    FROM (
        SELECT feature, month, coalesce(
            'name ' || name,
            CASE WHEN value IS NOT NULL THEN
                (SELECT count(*) FROM feature_bounds AS b WHERE b.feature = v.feature AND b.bound < v.value) END::VARCHAR,
            'missing'
        ) AS bin
        FROM feature_values AS v
    )
    GROUP BY feature, month, bin
),
segment_rates AS (
    SELECT month, CAST(month + INTERVAL 1 YEAR AS DATE) AS next_year, dimension, segment,
        count(*) / sum(count(*)) OVER (PARTITION BY month, dimension) AS share,
        count(*) FILTER (WHERE late) / count(*) AS rate,
        sum(count(*) FILTER (WHERE late)) OVER (PARTITION BY month, dimension) / sum(count(*)) OVER (PARTITION BY month, dimension)
            AS overall
    FROM (
        SELECT CAST(date_trunc('month', snapshot_month) AS DATE) AS month, dpd_bucket NOT IN ('current', 'unknown') AS late,
            unnest([
                {'dimension': 'product_type', 'segment': product_type},
                {'dimension': 'province_code', 'segment': province_code},
                {'dimension': 'credit_score_risk_label', 'segment': credit_score_risk_label}
            ], recursive := true)
        FROM credit_report
    )
    GROUP BY month, dimension, segment
)
