SELECT try_cast(field[1] AS BIGINT) AS product_id, field[2] AS product_name,
       try_cast(field[3] AS DECIMAL(12, 2)) AS product_price,
       try_cast(field[4] AS BIGINT) AS supplier_id, field[5] AS supplier_name,
       try_cast(field[6] AS BIGINT) AS store_id, field[7] AS store_name
FROM checked_lines
WHERE source_table = 'product_csv' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_id) = 1
