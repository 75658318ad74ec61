-- requires: stage_customers, stage_orders
WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM stage_orders
  WHERE customer_id IN (SELECT id FROM stage_customers)
), gaps AS (
  SELECT customer_id, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous_order_date,
         order_date
  FROM days
)
SELECT customer_id, previous_order_date, order_date,
       CAST(datediff('day', previous_order_date, order_date) AS INTEGER) AS gap_days
FROM gaps WHERE previous_order_date IS NOT NULL AND datediff('day', previous_order_date, order_date) > 90
