WITH roles AS (
  SELECT *,
         CASE expected WHEN 3 THEN [field[1]]
                       WHEN 7 THEN [field[1], field[4], field[6]]
                       ELSE [field[1], field[3], field[5]] END AS ids,
         if(expected = 7, field[3], '0') AS price,
         if(expected = 6, field[4], '0') AS units,
         if(expected = 6, field[2], '2000-01-01') AS day
  FROM csv_fields
)
SELECT source_table, line_id, file_name, line_no, line, field,
       CASE
         WHEN len(field) <> expected THEN 'field_count'
         WHEN len([x FOR x IN ids || [price, units, day] IF x IS NULL]) > 0 THEN 'missing_value'
         WHEN len([x FOR x IN ids
                   IF NOT regexp_full_match(x, '[0-9]+') OR try_cast(x AS BIGINT) IS NULL]) > 0
           OR NOT regexp_full_match(price, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
           OR NOT regexp_full_match(units, '-?[0-9]+') OR try_cast(units AS INT) IS NULL
           OR NOT regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
           OR try_cast(day[1:10] AS DATE) IS NULL THEN 'bad_value'
       END AS reason
FROM roles
