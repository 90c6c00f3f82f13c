SELECT * FROM stg_monthly_balances
