SELECT one.product_id AS product1, other.product_id AS product2, count(*) AS purchase_count,
       max(greatest(one.arrival_no, other.arrival_no)) AS last_arrival_no
FROM facts one JOIN facts other USING (order_id)
WHERE one.product_id < other.product_id
GROUP BY ALL
