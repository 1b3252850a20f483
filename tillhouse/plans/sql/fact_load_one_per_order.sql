SELECT order_id, order_date, product_id, customer_id, customer_name, gender, quantity,
       product_name, product_price, supplier_id, supplier_name, store_id, store_name, total_sale
FROM facts LEFT JOIN customer_master USING (customer_id)
WHERE arrival_no IN (SELECT min(arrival_no) FROM complete_feed GROUP BY order_id)
