SELECT * FROM transaction_feed ORDER BY arrival_no LIMIT 100
