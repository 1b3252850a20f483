WITH totals AS (
  SELECT month, day_type, product_name, sum(total_sale)::DECIMAL(28, 2) AS total_revenue
  FROM facts WHERE year = 2019 GROUP BY ALL
)
SELECT month, day_type,
       row_number() OVER (
         PARTITION BY month, day_type ORDER BY total_revenue DESC, product_name NULLS FIRST
       )::INT AS place,
       product_name, total_revenue
FROM totals QUALIFY place <= 5
