SELECT product1, product2, purchase_count FROM product_pairs
