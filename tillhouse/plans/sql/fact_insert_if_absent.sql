SELECT * FROM stored_facts
UNION ALL
SELECT * FROM wide_facts ANTI JOIN stored_facts USING (order_id, product_id)
