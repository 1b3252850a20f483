WITH earned AS (
  SELECT product_id, sum(total_sale)::DECIMAL(28, 2) AS revenue
  FROM facts GROUP BY ALL HAVING revenue > 0
), ranked AS (
  SELECT *, row_number() OVER best AS place,
         (sum(revenue) OVER best)::DECIMAL(28, 2) AS cumulative_revenue,
         (sum(revenue) OVER ())::DECIMAL(28, 2) AS total
  FROM earned WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
