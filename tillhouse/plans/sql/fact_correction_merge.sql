WITH latest AS MATERIALIZED (
  SELECT * FROM complete_feed
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY arrival_no DESC) = 1
)
SELECT order_id, product_id, l.order_date, l.quantity, product_price,
       (l.quantity * product_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS total_sale,
       if(l.order_date IS DISTINCT FROM s.order_date OR l.quantity <> s.quantity
            OR l.quantity * product_price::DECIMAL(28, 2) <> s.total_sale,
          'updated', 'unchanged') AS outcome
FROM stored_facts s JOIN latest l USING (order_id, product_id)
UNION ALL
SELECT order_id, product_id, order_date, quantity, product_price, total_sale, 'unchanged'
FROM stored_facts ANTI JOIN latest USING (order_id, product_id)
UNION ALL
SELECT order_id, product_id, order_date, quantity, product_price,
       (quantity * product_price::DECIMAL(28, 2))::DECIMAL(18, 2), 'inserted'
FROM latest
ANTI JOIN stored_facts USING (order_id, product_id)
JOIN usable_products USING (product_id)
