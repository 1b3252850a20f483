SELECT product_name, ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1] AS season,
       sum(total_sale)::DECIMAL(28, 2) AS total_sales
FROM facts GROUP BY ALL
