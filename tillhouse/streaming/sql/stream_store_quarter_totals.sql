SELECT store_id, year, quarter, sum(total_sale)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::BIGINT AS units, count(*) AS fact_count
FROM facts GROUP BY ALL
