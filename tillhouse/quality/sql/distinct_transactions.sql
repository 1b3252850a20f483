SELECT min(arrival_no) AS first_arrival_no, order_id, order_date, product_id, quantity,
       customer_id, time_id, count(*) AS copies
FROM transaction_feed GROUP BY ALL
