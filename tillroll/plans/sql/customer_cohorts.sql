-- requires: stage_customers, stage_orders
WITH months AS (
  SELECT DISTINCT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS active_month
  FROM stage_orders o WHERE o.customer_id IN (SELECT id FROM stage_customers)
), cohorts AS (
  SELECT customer_id, min(active_month) AS cohort_month FROM months GROUP BY customer_id
)
SELECT c.cohort_month,
       CAST(datediff('month', c.cohort_month, m.active_month) AS INTEGER) AS months_since,
       count(DISTINCT m.customer_id) AS customers,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM months m JOIN cohorts c ON m.customer_id = c.customer_id
GROUP BY c.cohort_month, 2
