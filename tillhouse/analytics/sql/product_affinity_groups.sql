WITH RECURSIVE held AS (
  SELECT product_id, count(*) AS orders FROM facts GROUP BY ALL
), strong AS (
  SELECT product1, product2
  FROM product_pairs JOIN held a ON a.product_id = product1 JOIN held b ON b.product_id = product2
  WHERE purchase_count >= 3 AND 20 * purchase_count >= a.orders + b.orders - purchase_count
), links AS MATERIALIZED (
  SELECT product1 AS source, product2 AS target FROM strong
  UNION ALL SELECT product2, product1 FROM strong
), reach AS (
  SELECT product_id, product_id AS reached FROM held
  UNION
  SELECT product_id, target FROM reach JOIN links ON source = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
