SELECT f.order_id, f.product_id, f.customer_id, m.customer_name, m.gender, f.total_sale,
       m.customer_name IS DISTINCT FROM f.customer_name
         OR m.gender IS DISTINCT FROM f.gender AS repaired
FROM stored_facts f JOIN customer_master m USING (customer_id)
UNION ALL
SELECT order_id, product_id, customer_id, customer_name, gender, total_sale, false
FROM stored_facts ANTI JOIN customer_master USING (customer_id)
