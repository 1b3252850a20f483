SELECT store_id, store_name, supplier_id, supplier_name, product_name,
       sum(total_sale)::DECIMAL(28, 2) AS total_sales
FROM facts GROUP BY ALL
