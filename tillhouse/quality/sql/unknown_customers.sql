SELECT customer_id, count(DISTINCT order_id) AS order_count,
       sum(total_sale)::DECIMAL(28, 2) AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date,
       coalesce(customer_id IN (SELECT customer_id FROM customer_updates), false) AS delivered_later
FROM facts ANTI JOIN customer_master USING (customer_id)
GROUP BY customer_id
