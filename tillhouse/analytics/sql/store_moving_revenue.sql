WITH daily AS (
  SELECT store_id, order_date AS sales_date, sum(total_sale) AS taken FROM facts GROUP BY ALL
), calendar AS (
  SELECT store_id,
         unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE
           AS sales_date
  FROM daily GROUP BY store_id
), filled AS (
  SELECT store_id, sales_date, coalesce(taken, 0)::DECIMAL(28, 2) AS revenue
  FROM calendar LEFT JOIN daily USING (store_id, sales_date)
)
SELECT *,
       sum(revenue) OVER (days ROWS 6 PRECEDING)::DECIMAL(28, 2) AS revenue_7d,
       sum(revenue) OVER (days ROWS 27 PRECEDING)::DECIMAL(28, 2) AS revenue_28d,
       sum(revenue) OVER (
         PARTITION BY store_id, year(sales_date) ORDER BY sales_date
       )::DECIMAL(28, 2) AS revenue_ytd
FROM filled WINDOW days AS (PARTITION BY store_id ORDER BY sales_date)
