SELECT order_date, count(*) AS fact_count,
       count(*) - count(c.customer_id) AS unknown_customer_facts,
       count(c.customer_id) FILTER (
         c.customer_name IS DISTINCT FROM f.customer_name OR c.gender IS DISTINCT FROM f.gender
       ) AS wrong_customer_facts,
       count(*) - count(p.product_price) AS unpriced_facts,
       count(*) FILTER (p.product_price <> f.product_price) AS repriced_facts,
       count(*) FILTER (
         quantity * f.product_price::DECIMAL(28, 2) IS DISTINCT FROM total_sale
       ) AS miscalculated_facts,
       coalesce(sum(quantity * p.product_price::DECIMAL(28, 2) - total_sale), 0)::DECIMAL(28, 2)
         AS repricing_effect
FROM stored_facts f
LEFT JOIN product_master p ON p.product_id = f.product_id
LEFT JOIN customer_master c ON c.customer_id = f.customer_id
GROUP BY order_date
