SELECT * FROM staged_customers CROSS JOIN staged_products
