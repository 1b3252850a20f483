WITH gaps AS (
  SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (
              PARTITION BY order_id ORDER BY received_at)) > 1800000000 AS after_gap
  FROM first_transactions
), numbered AS (
  SELECT *,
         count(*) FILTER (after_gap) OVER (PARTITION BY order_id ORDER BY received_at) AS delivery
  FROM gaps
)
SELECT order_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM numbered GROUP BY order_id, delivery
