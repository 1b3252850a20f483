WITH profiles AS (
  SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
         count(DISTINCT order_id) AS order_count, sum(total_sale)::DECIMAL(28, 2) AS revenue,
         count(*) OVER () AS buyers
  FROM facts GROUP BY customer_id
)
SELECT * EXCLUDE (buyers),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // buyers)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // buyers)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // buyers)::INT AS spend_score
FROM profiles
