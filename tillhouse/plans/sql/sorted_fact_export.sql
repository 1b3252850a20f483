SELECT row_number() OVER (
         ORDER BY store_name NULLS FIRST, order_date, total_sale DESC, order_id, product_id
       ) AS place,
       store_name, order_date, total_sale, order_id, product_id
FROM facts
