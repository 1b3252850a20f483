SELECT order_id, product_id, arrival_no, order_date, quantity, customer_id,
       if(product_id IN (SELECT product_id FROM product_master),
          'incomplete_product', 'unknown_product') AS reason
FROM first_transactions ANTI JOIN usable_products USING (product_id)
