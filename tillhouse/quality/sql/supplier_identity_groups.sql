WITH RECURSIVE named AS (
  SELECT DISTINCT supplier_id,
         nullif(trim(regexp_replace(lower(supplier_name), '[ \t-\r]+', ' ', 'g'), ' '), '') AS name
  FROM product_master WHERE supplier_id IS NOT NULL
), links AS (
  SELECT DISTINCT one.supplier_id AS source, other.supplier_id AS target
  FROM named one JOIN named other USING (name)
), reach AS (
  SELECT supplier_id, supplier_id AS reached FROM named
  UNION
  SELECT supplier_id, target FROM reach JOIN links ON source = reached
)
SELECT supplier_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
