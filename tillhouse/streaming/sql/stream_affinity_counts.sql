SELECT * FROM product_pairs
