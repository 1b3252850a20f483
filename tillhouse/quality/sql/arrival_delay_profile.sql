WITH delays AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month,
         (make_timestamp(epoch_us(received_at))::DATE - order_date)::INT AS delay
  FROM transaction_feed WHERE order_date IS NOT NULL
)
SELECT order_month, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 7) AS late_rows,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays GROUP BY order_month
