WITH outcomes AS (
  SELECT file_name, reason, s.line_id IS NOT NULL AS staged
  FROM checked_lines c LEFT JOIN staged_transactions s ON s.line_id = c.line_id
  WHERE source_table = 'transaction_csv'
)
SELECT file_name, count(staged) AS data_lines, count(reason) AS rejected_lines,
       count(*) FILTER (staged) AS staged_lines,
       count(*) FILTER (reason IS NULL AND NOT staged) AS repeated_lines
FROM (SELECT DISTINCT file_name FROM transaction_csv) LEFT JOIN outcomes USING (file_name)
GROUP BY file_name
