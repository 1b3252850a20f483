WITH monthly AS (
  SELECT product_id, year * 12 + month AS month_no, sum(total_sale)::DOUBLE AS revenue
  FROM facts GROUP BY ALL
), spans AS (
  SELECT product_id, min(month_no) AS first_no, max(month_no) AS last_no FROM monthly GROUP BY ALL
), series AS (
  SELECT product_id, month_no - first_no AS x, coalesce(revenue, 0) AS y
  FROM (SELECT *, unnest(generate_series(first_no, last_no)) AS month_no FROM spans)
  LEFT JOIN monthly USING (product_id, month_no)
)
SELECT product_id, count(*)::INT AS month_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, intercept + slope * month_count AS next_month_revenue
FROM series GROUP BY product_id HAVING count(*) >= 6
