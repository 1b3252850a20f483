SELECT * FROM product_master
UNION ALL
SELECT * EXCLUDE (update_no, received_at)
FROM usable_deliveries ANTI JOIN product_master USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_no) = 1
