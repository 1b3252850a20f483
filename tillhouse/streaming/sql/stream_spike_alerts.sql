WITH daily AS (
  SELECT product_id, received_date, sum(total_sale)::DECIMAL(28, 2) AS daily_revenue
  FROM facts GROUP BY ALL
), compared AS (
  SELECT *, count(*) OVER earlier AS earlier_days, sum(daily_revenue) OVER earlier AS total
  FROM daily
  WINDOW earlier AS (
    PARTITION BY product_id ORDER BY received_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  )
)
SELECT * EXCLUDE (total), total::DOUBLE / earlier_days AS earlier_average
FROM compared
WHERE earlier_days >= 7 AND daily_revenue * earlier_days::INT > 2 * total
