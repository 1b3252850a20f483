WITH buyers AS MATERIALIZED (
  SELECT product_id, customer_id, count(*) OVER (PARTITION BY product_id) AS size
  FROM (SELECT DISTINCT product_id, customer_id FROM facts) QUALIFY size >= 5
)
SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS shared_buyers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM buyers a JOIN buyers b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
