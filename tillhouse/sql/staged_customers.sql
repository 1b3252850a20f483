SELECT try_cast(field[1] AS BIGINT) AS customer_id, field[2] AS customer_name, field[3] AS gender
FROM checked_lines
WHERE source_table = 'customer_csv' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id) = 1
