SELECT product_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT order_date) AS sale_days, count(order_id) AS fact_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_sale), 0)::DECIMAL(28, 2) AS revenue,
       sum(total_sale)::DOUBLE / count(DISTINCT order_date) AS avg_daily_revenue
FROM product_master LEFT JOIN facts USING (product_id)
GROUP BY product_id
