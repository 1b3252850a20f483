SELECT product_id, product_name, 'H' || ((month + 5) // 6) AS half_year,
       sum(total_sale)::DECIMAL(28, 2) AS total_revenue, sum(quantity)::BIGINT AS total_quantity
FROM facts GROUP BY ALL
