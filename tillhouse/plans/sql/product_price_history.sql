WITH versions AS (
  SELECT product_id, product_price, received_at AS valid_from FROM product_updates
  WHERE product_id IS NOT NULL AND product_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, received_at ORDER BY update_no DESC) = 1
  UNION ALL
  SELECT product_id, product_price, NULL FROM product_master WHERE product_price IS NOT NULL
), changes AS (
  SELECT * FROM versions
  QUALIFY product_price IS DISTINCT FROM
          lag(product_price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER history)::INT AS period_no, product_price, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
