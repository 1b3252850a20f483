WITH counted AS (
  SELECT store_id, order_date, total_sale AS earlier, 0 AS added FROM stored_facts
  UNION ALL
  SELECT store_id, order_date, 0, total_sale
  FROM facts ANTI JOIN stored_facts USING (order_id, product_id)
)
SELECT store_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
       sum(earlier)::DECIMAL(28, 2) AS revenue_before, sum(added)::DECIMAL(28, 2) AS revenue_added,
       sum(earlier + added)::DECIMAL(28, 2) AS revenue, count(*) AS fact_count
FROM counted GROUP BY ALL
