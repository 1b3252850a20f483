SELECT 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count,
       count(DISTINCT order_id) AS distinct_count,
       min(order_id)::VARCHAR AS min_value, max(order_id)::VARCHAR AS max_value
FROM transaction_feed
UNION ALL
SELECT 'order_date', count(*), count(*) - count(order_date), count(DISTINCT order_date),
       min(order_date)::VARCHAR, max(order_date)::VARCHAR
FROM transaction_feed
UNION ALL
SELECT 'product_id', count(*), count(*) - count(product_id), count(DISTINCT product_id),
       min(product_id)::VARCHAR, max(product_id)::VARCHAR
FROM transaction_feed
UNION ALL
SELECT 'quantity', count(*), count(*) - count(quantity), count(DISTINCT quantity),
       min(quantity)::VARCHAR, max(quantity)::VARCHAR
FROM transaction_feed
UNION ALL
SELECT 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id),
       min(customer_id)::VARCHAR, max(customer_id)::VARCHAR
FROM transaction_feed
UNION ALL
SELECT 'time_id', count(*), count(*) - count(time_id), count(DISTINCT time_id),
       min(time_id)::VARCHAR, max(time_id)::VARCHAR
FROM transaction_feed
