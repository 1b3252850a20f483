WITH versions AS (
  SELECT product_id, received_at AS since, update_no, product_price, store_id FROM usable_deliveries
  UNION ALL
  SELECT product_id, NULL, NULL, product_price, store_id FROM usable_products
)
SELECT order_id, product_id, order_date, quantity, update_no, product_price, store_id,
       (quantity * product_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS total_sale
FROM first_transactions JOIN versions USING (product_id)
WHERE since IS NULL OR since <= received_at
QUALIFY row_number() OVER (
  PARTITION BY arrival_no ORDER BY since DESC NULLS LAST, update_no DESC
) = 1
