WITH gaps AS (
  SELECT product_id, customer_id,
         (order_date - lag(order_date) OVER (
            PARTITION BY product_id, customer_id ORDER BY order_date))::INT AS gap
  FROM (SELECT DISTINCT product_id, customer_id, order_date FROM facts WHERE quantity > 0)
)
SELECT product_id, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gap_count, avg(gap) AS mean_gap,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap
FROM gaps GROUP BY product_id HAVING count(gap) > 0
