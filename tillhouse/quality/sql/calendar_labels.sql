SELECT order_date, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
       month(order_date)::INT AS month, (dayofweek(order_date) + 1)::INT AS day_of_week,
       if(isodow(order_date) >= 6, 'Weekend', 'Weekday') AS day_type,
       coalesce(['Spring', 'Summer', 'Fall'][month(order_date) // 3], 'Winter') AS season,
       if(month(order_date) < 7, 'H1', 'H2') AS half_year, count(*) AS feed_rows
FROM transaction_feed GROUP BY order_date
