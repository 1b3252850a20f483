WITH overall AS (
  SELECT product_id, sum(total_sale)::DECIMAL(28, 2) AS total,
         count(DISTINCT order_date)::INT AS days
  FROM facts GROUP BY ALL
)
SELECT product_id, product_name, order_date, sum(total_sale)::DECIMAL(28, 2) AS daily_revenue,
       total::DOUBLE / days AS avg_daily_revenue,
       if(daily_revenue * days > 2 * total, 'Outlier', 'Normal') AS revenue_spike_flag
FROM facts JOIN overall USING (product_id)
GROUP BY product_id, product_name, order_date, total, days
