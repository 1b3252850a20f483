WITH sold AS (
  SELECT *, year(received_at) AS sold_in FROM complete_feed
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY sold_in, arrival_no) = 1
), listed AS (
  SELECT * FROM (
    SELECT product_id, product_price, store_id, 0 AS listed_in, 0 AS update_no FROM usable_products
    UNION ALL
    SELECT product_id, product_price, store_id, year(received_at), update_no FROM usable_deliveries
  )
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY listed_in, update_no) = 1
), known AS (
  SELECT * FROM (
    SELECT customer_id, customer_name, gender, 0 AS known_in, 0 AS update_no FROM customer_master
    UNION ALL
    SELECT customer_id, customer_name, gender, year(received_at), update_no FROM customer_updates
  )
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY known_in, update_no) = 1
)
SELECT order_id, product_id, order_date, quantity, sold.customer_id, customer_name, gender,
       product_price, store_id,
       (quantity * product_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS total_sale,
       greatest(sold_in, listed_in)::INT AS run_year
FROM sold JOIN listed USING (product_id)
LEFT JOIN known ON known.customer_id = sold.customer_id AND known_in <= greatest(sold_in, listed_in)
