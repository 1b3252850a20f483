WITH yearly AS (
  SELECT store_id, product_id, year(order_date)::INT AS year, sum(quantity) AS units,
         (sum(total_sale) * 100)::HUGEINT AS cents
  FROM (
    SELECT store_id, product_id, order_date, quantity, total_sale FROM stored_facts
    UNION ALL
    SELECT store_id, product_id, order_date, quantity, total_sale
    FROM facts ANTI JOIN stored_facts USING (order_id, product_id)
  )
  WHERE order_date IS NOT NULL
  GROUP BY ALL
), earlier AS (
  SELECT store_id, product_id, year + 1 AS year, units AS old_units, cents AS old_cents FROM yearly
), effects AS (
  SELECT store_id, year, sum(old_cents) AS was, sum(cents) AS now,
         sum(if(old_cents IS NULL, cents, 0)) AS gained, sum(if(cents IS NULL, -old_cents, 0)) AS lost,
         sum(if(units IS NOT NULL AND old_units > 0,
                sign((units - old_units) * old_cents)
                  * ((2 * abs((units - old_units) * old_cents) + old_units) // (2 * old_units)),
                0)) AS volume
  FROM yearly FULL JOIN earlier USING (store_id, product_id, year)
  GROUP BY ALL
)
SELECT store_id, year,
       (was::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS previous_revenue,
       (now::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS revenue,
       (gained::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS new_effect,
       (lost::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS lost_effect,
       (volume::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS volume_effect,
       ((now - was - gained - lost - volume)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS price_effect
FROM effects
WHERE was IS NOT NULL AND now IS NOT NULL
