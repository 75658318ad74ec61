-- requires: stage_customers, stage_orders
WITH m AS (
  SELECT c.id AS customer_id, c.name AS customer_name, c.email, c.city, c.state, c.created_at,
         count(DISTINCT o.order_id) AS total_orders,
         sum(o.final_amount) AS lifetime_value,
         CAST(sum(o.final_amount) AS DOUBLE) / NULLIF(count(o.final_amount), 0) AS avg_order_value,
         max(o.order_date) AS last_order_date,
         min(o.order_date) AS first_order_date
  FROM stage_customers c LEFT JOIN stage_orders o ON c.id = o.customer_id
  GROUP BY c.id, c.name, c.email, c.city, c.state, c.created_at
)
SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST, email ASC NULLS LAST) AS customer_key,
       customer_id, customer_name, email, city, state, total_orders, lifetime_value, avg_order_value,
       last_order_date, first_order_date,
       CAST(datediff('day', last_order_date, DATE '2026-04-26') AS INTEGER) AS days_since_last_order,
       CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'Regular'
            WHEN total_orders >= 1 THEN 'Active' ELSE 'Inactive' END AS customer_segment,
       created_at, TIMESTAMP '2026-04-26 00:00:00' AS last_updated
FROM m
