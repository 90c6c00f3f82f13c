SELECT * FROM stg_payments WHERE payment_date >= DATE '2025-04-30' - INTERVAL 90 DAY
