WITH first_delivery AS (
  SELECT * FROM usable_deliveries
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_no) = 1
)
SELECT order_id, product_id, order_date, quantity, product_price,
       (quantity * product_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS total_sale,
       update_no, supplier_id, store_id
FROM first_transactions
ANTI JOIN usable_products USING (product_id)
JOIN first_delivery USING (product_id)
