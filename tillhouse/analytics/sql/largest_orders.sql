SELECT row_number() OVER (ORDER BY sum(total_sale) DESC, order_id)::INT AS place, order_id,
       min(order_date) AS order_date, count(*) AS fact_count, sum(quantity)::BIGINT AS units,
       sum(total_sale)::DECIMAL(28, 2) AS revenue
FROM facts GROUP BY order_id QUALIFY place <= 5
