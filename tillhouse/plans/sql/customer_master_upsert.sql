WITH latest AS (
  SELECT customer_id, customer_name, gender FROM customer_updates
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_no DESC) = 1
)
SELECT l.*,
       CASE WHEN m.customer_id IS NULL THEN 'inserted'
            WHEN l.customer_name IS DISTINCT FROM m.customer_name
              OR l.gender IS DISTINCT FROM m.gender THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest l LEFT JOIN customer_master m ON m.customer_id = l.customer_id
UNION ALL
SELECT *, 'unchanged' FROM customer_master ANTI JOIN latest USING (customer_id)
