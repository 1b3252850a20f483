WITH medians AS (
  SELECT store_id, list(product_price ORDER BY product_price)[(count(*) + 1) // 2] AS store_median
  FROM product_master WHERE product_price > 0 GROUP BY store_id
)
SELECT product_id, store_id, product_price, store_median,
       if(product_price <= 0, 'not_positive', 'too_high') AS reason
FROM product_master LEFT JOIN medians USING (store_id)
WHERE store_id IS NOT NULL AND (product_price <= 0 OR product_price > 20 * store_median)
