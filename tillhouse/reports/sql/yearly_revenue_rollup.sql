SELECT store_id, supplier_id, product_id, year, sum(total_sale)::DECIMAL(28, 2) AS total_revenue
FROM facts
GROUP BY ROLLUP (store_id, supplier_id, product_id, year)
HAVING count(*) > 0
