SELECT * FROM credit_report
