WITH members AS (
  SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
         count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM facts GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(total_sale)::DECIMAL(28, 2) AS revenue
FROM facts JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
