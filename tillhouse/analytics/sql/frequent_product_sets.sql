WITH frequent AS MATERIALIZED (
  SELECT product1, product2 FROM product_pairs WHERE purchase_count >= 5
), twos AS MATERIALIZED (
  SELECT order_id, product1 AS a, product2 AS b
  FROM facts one JOIN facts other USING (order_id)
  JOIN frequent ON product1 = one.product_id AND product2 = other.product_id
), threes AS MATERIALIZED (
  SELECT x.order_id, x.a, x.b, y.b AS c
  FROM twos x JOIN twos y ON y.order_id = x.order_id AND y.a = x.b
  QUALIFY count(*) OVER (PARTITION BY x.a, x.b, y.b) >= 5
), held AS (
  SELECT [a, b] AS ids FROM twos
  UNION ALL SELECT [a, b, c] FROM threes
  UNION ALL SELECT [x.a, x.b, x.c, y.c]
  FROM threes x JOIN threes y ON y.order_id = x.order_id AND y.a = x.b AND y.b = x.c
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS order_count
FROM held GROUP BY ALL HAVING count(*) >= 5
