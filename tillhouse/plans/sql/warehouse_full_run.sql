SELECT order_id, order_date, product_id, customer_id, customer_name, gender, quantity,
       product_name, product_price, supplier_id, supplier_name, store_id, store_name,
       (quantity * product_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS total_sale
FROM staged_transactions
JOIN staged_products USING (product_id)
LEFT JOIN staged_customers USING (customer_id)
