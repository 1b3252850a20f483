SELECT DISTINCT * FROM product_updates
WHERE product_id IS NOT NULL AND product_price IS NOT NULL
  AND supplier_id IS NOT NULL AND store_id IS NOT NULL
