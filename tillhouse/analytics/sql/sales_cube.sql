SELECT grouping(store_id, year, gender, day_type)::INT AS left_out,
       store_id, year, gender, day_type,
       sum(total_sale)::DECIMAL(28, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count
FROM facts LEFT JOIN customer_master USING (customer_id)
GROUP BY CUBE (store_id, year, gender, day_type)
HAVING count(*) > 0
