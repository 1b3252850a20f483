SELECT supplier_id, supplier_name,
       count(*) OVER (PARTITION BY supplier_id) AS names_for_id,
       count(*) OVER (PARTITION BY supplier_name) AS ids_for_name, count(*) AS product_count
FROM product_master
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
GROUP BY supplier_id, supplier_name
QUALIFY names_for_id > 1 OR ids_for_name > 1
