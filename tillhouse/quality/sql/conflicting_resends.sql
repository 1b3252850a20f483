SELECT order_id, product_id, count(DISTINCT (order_date, quantity, customer_id)) AS versions,
       count(*) AS arrivals,
       arg_min(quantity, arrival_no) AS first_quantity,
       arg_max(quantity, arrival_no) AS last_quantity,
       count(DISTINCT order_date) > 1 AS date_differs,
       count(DISTINCT quantity) > 1 AS quantity_differs,
       count(DISTINCT customer_id) > 1 AS customer_differs
FROM complete_feed GROUP BY ALL HAVING versions > 1
