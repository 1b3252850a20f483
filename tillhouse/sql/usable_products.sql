SELECT * FROM product_master
WHERE product_price IS NOT NULL AND supplier_id IS NOT NULL AND store_id IS NOT NULL
