WITH lines AS (
  SELECT 'customer_csv' AS source_table, 3 AS expected, * FROM customer_csv
  UNION ALL SELECT 'product_csv', 7, * FROM product_csv
  UNION ALL SELECT 'transaction_csv', 6, * FROM transaction_csv
)
SELECT *,
       regexp_replace(line, '\r$', '') AS text,
       regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS quoted,
       [if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x) FOR x IN quoted] AS unquoted,
       [nullif(regexp_replace(replace(x, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        FOR x IN unquoted] AS field
FROM lines
WHERE line_no <> 1
