-- Percentages are worked out in whole cents, because dividing decimals gives a float here.
WITH months AS (
  SELECT store_id, supplier_id, month, sum(total_sale)::DECIMAL(28, 2) AS revenue
  FROM facts GROUP BY ALL
), compared AS (
  SELECT m.*, abs(m.revenue - coalesce(p.revenue, 0))::DECIMAL(28, 2) AS change,
         (greatest(coalesce(p.revenue, 0), 1) * 100)::HUGEINT AS base_cents
  FROM months m LEFT JOIN months p
    ON p.store_id = m.store_id AND p.supplier_id = m.supplier_id AND p.month = m.month - 1
)
SELECT store_id, supplier_id, month, revenue AS current_revenue, change AS revenue_difference,
       ((((change * 100)::HUGEINT * 20000 + base_cents) // (2 * base_cents))::DECIMAL(30, 0)
        * 0.01)::DECIMAL(28, 2) AS revenue_volatility
FROM compared
