WITH spikes AS (
  SELECT product_id, order_date, sum(total_sale)::DECIMAL(28, 2) AS daily
  FROM facts GROUP BY product_id, order_date
  QUALIFY daily * (count(*) OVER (PARTITION BY product_id))::INT
          > 2 * sum(daily) OVER (PARTITION BY product_id)
), runs AS (
  SELECT *, order_date - row_number() OVER (PARTITION BY product_id ORDER BY order_date)::INT AS run
  FROM spikes
)
SELECT product_id, min(order_date) AS start_date, max(order_date) AS end_date,
       count(*)::INT AS streak_days, sum(daily)::DECIMAL(28, 2) AS revenue
FROM runs GROUP BY product_id, run HAVING count(*) >= 2
