-- Percentages are worked out in whole cents, because dividing decimals gives a float here.
WITH months AS (
  SELECT store_id, year, month, sum(total_sale)::DECIMAL(28, 2) AS revenue,
         (sum(total_sale) * 100)::HUGEINT AS cents
  FROM facts GROUP BY ALL
)
SELECT m.store_id, m.year, m.month, m.revenue, p.revenue AS previous_revenue,
       ((sign(m.cents - p.cents) * sign(p.cents)
         * ((abs(m.cents - p.cents) * 20000 + abs(p.cents)) // nullif(2 * abs(p.cents), 0))
        )::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS growth_rate
FROM months m
LEFT JOIN months p ON p.store_id = m.store_id AND p.month = m.month AND p.year = m.year - 1
