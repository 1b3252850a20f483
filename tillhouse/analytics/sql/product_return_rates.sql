SELECT product_id,
       sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
       -sum(if(quantity < 0, quantity, 0))::BIGINT AS units_returned,
       sum(if(quantity > 0, total_sale, 0))::DECIMAL(28, 2) AS gross_revenue,
       -sum(if(quantity < 0, total_sale, 0))::DECIMAL(28, 2) AS refunds,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM facts GROUP BY product_id
