WITH report AS (
  SELECT month, day_type, product_name, sum(total_sale)::DECIMAL(28, 2) AS total_revenue
  FROM facts WHERE year = 2019 GROUP BY ALL
)
SELECT row_number() OVER (
         ORDER BY month, day_type, total_revenue DESC, product_name NULLS FIRST
       )::INT AS place, *
FROM report QUALIFY place <= 5
