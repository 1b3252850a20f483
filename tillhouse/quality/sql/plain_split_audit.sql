SELECT source_table, line_id,
       if(rtrim(text, ',') = '', 0, len(string_split(rtrim(text, ','), ',')))::INT AS plain_fields,
       len(field)::INT AS csv_fields,
       if(len(field) = expected, 'lost', 'let_through') AS verdict
FROM csv_fields
WHERE (plain_fields = expected) <> (len(field) = expected)
