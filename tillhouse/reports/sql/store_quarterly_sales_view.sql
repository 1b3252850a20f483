SELECT store_id, store_name, quarter, sum(total_sale)::DECIMAL(28, 2) AS total_quarterly_sales
FROM facts GROUP BY ALL
