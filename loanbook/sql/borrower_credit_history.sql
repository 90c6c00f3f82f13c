SELECT * FROM borrower_history
