-- Percentages are worked out in whole cents, because dividing decimals gives a float here.
WITH quarters AS (
  SELECT store_id, quarter, sum(total_sale)::DECIMAL(28, 2) AS revenue,
         (sum(total_sale) * 100)::HUGEINT AS cents
  FROM facts WHERE year = 2019 GROUP BY ALL
)
SELECT q.store_id, q.quarter, q.revenue AS current_revenue, p.revenue AS previous_revenue,
       ((sign(q.cents - p.cents) * sign(p.cents)
         * ((abs(q.cents - p.cents) * 20000 + abs(p.cents)) // nullif(2 * abs(p.cents), 0))
        )::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS growth_rate
FROM quarters q LEFT JOIN quarters p ON p.store_id = q.store_id AND p.quarter = q.quarter - 1
