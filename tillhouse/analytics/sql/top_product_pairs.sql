SELECT row_number() OVER (ORDER BY purchase_count DESC, product1, product2)::INT AS place,
       product1, product2, a.product_name AS product1_name, b.product_name AS product2_name,
       purchase_count
FROM product_pairs
JOIN product_master a ON a.product_id = product1
JOIN product_master b ON b.product_id = product2
QUALIFY place <= 5
