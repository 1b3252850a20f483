WITH matches AS (
  SELECT product_id, product_price, received_at AS delivered_at FROM usable_deliveries
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at, update_no) = 1
), waited AS (
  SELECT *, epoch_us(delivered_at) - epoch_us(received_at) AS micros,
         CASE WHEN micros <= 0 THEN 'ready'
              WHEN micros <= 720 * 3600000000 THEN 'released'
              ELSE 'expired' END AS status
  FROM first_transactions
  ANTI JOIN product_master USING (product_id)
  LEFT JOIN matches USING (product_id)
)
SELECT order_id, product_id, status,
       if(status = 'expired', NULL, greatest(micros, 0) // 1000000) AS wait_seconds,
       if(status = 'expired', NULL, quantity * product_price::DECIMAL(28, 2))::DECIMAL(18, 2)
         AS total_sale
FROM waited
