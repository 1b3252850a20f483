SELECT store_id, window_start, window_start + 6 AS window_end,
       sum(total_sale)::DECIMAL(28, 2) AS revenue, count(*) AS fact_count
FROM (
  SELECT store_id, total_sale, order_date - unnest(range(7))::INT AS window_start
  FROM facts WHERE received_date - order_date <= 7
)
GROUP BY store_id, window_start
