SELECT month, day_type, product_name, sum(total_sale)::DECIMAL(28, 2) AS total_revenue
FROM facts WHERE year = 2019 GROUP BY ALL
