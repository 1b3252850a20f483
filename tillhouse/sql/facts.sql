SELECT *,
       CAST(quantity * CAST(product_price AS DECIMAL(28, 2)) AS DECIMAL(18, 2)) AS total_sale,
       CAST(year(order_date) AS INT) AS year,
       CAST(quarter(order_date) AS INT) AS quarter,
       CAST(month(order_date) AS INT) AS month,
       if(isodow(order_date) >= 6, 'Weekend', 'Weekday') AS day_type
FROM first_transactions JOIN usable_products USING (product_id)
