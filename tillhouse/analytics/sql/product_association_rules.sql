WITH held AS (
  SELECT product_id, count(*) AS orders, (SELECT count(DISTINCT order_id) FROM facts) AS all_orders
  FROM facts GROUP BY product_id
), rules AS (
  SELECT product1 AS antecedent, product2 AS consequent, purchase_count FROM product_pairs
  UNION ALL
  SELECT product2, product1, purchase_count FROM product_pairs
)
SELECT antecedent, consequent, purchase_count AS pair_orders,
       purchase_count / a.all_orders AS support, purchase_count / a.orders AS confidence,
       confidence / (c.orders / c.all_orders) AS lift
FROM rules JOIN held a ON a.product_id = antecedent JOIN held c ON c.product_id = consequent
WHERE purchase_count >= 5
