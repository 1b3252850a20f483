WITH kept AS (SELECT * FROM stored_facts WHERE year(order_date) IS DISTINCT FROM 2018)
SELECT order_id, product_id, order_date, quantity, product_price, total_sale, false AS restated
FROM kept
UNION ALL
SELECT order_id, product_id, order_date, quantity, product_price, total_sale, true
FROM facts ANTI JOIN kept USING (order_id, product_id)
WHERE year = 2018
