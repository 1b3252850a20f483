WITH product_keys AS (
  SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM product_master
), customer_keys AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS known_key FROM customer_master
)
SELECT order_id, product_key, coalesce(known_key, 0) AS customer_key,
       strftime(order_date, '%Y%m%d')::INT AS date_key, quantity, total_sale
FROM facts JOIN product_keys USING (product_id) LEFT JOIN customer_keys USING (customer_id)
