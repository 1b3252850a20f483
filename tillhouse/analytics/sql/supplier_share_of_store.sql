WITH suppliers AS (
  SELECT store_id, year, supplier_id, sum(total_sale)::DECIMAL(28, 2) AS revenue
  FROM facts GROUP BY ALL
)
SELECT *,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY store_id, year), 0) AS share,
       rank() OVER (PARTITION BY store_id, year ORDER BY revenue DESC)::INT AS place
FROM suppliers
