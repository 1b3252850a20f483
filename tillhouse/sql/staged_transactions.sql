SELECT try_cast(field[1] AS BIGINT) AS order_id, try_cast(field[2][1:10] AS DATE) AS order_date,
       try_cast(field[3] AS BIGINT) AS product_id, try_cast(field[4] AS INT) AS quantity,
       try_cast(field[5] AS BIGINT) AS customer_id, field[6] AS time_id, line_id
FROM checked_lines
WHERE source_table = 'transaction_csv' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_id) = 1
