SELECT * EXCLUDE (line_id) FROM staged_transactions
