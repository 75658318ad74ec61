-- requires: stage_orders, stage_products
WITH m AS (
  SELECT product_id, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
         sum(quantity) AS total_quantity_sold, sum(final_amount) AS total_revenue,
         CAST(sum(final_amount) AS DOUBLE) / NULLIF(count(final_amount), 0) AS avg_order_value
  FROM stage_orders GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category, COALESCE(m.total_orders, 0) AS total_orders,
       COALESCE(m.unique_customers, 0) AS unique_customers, m.total_quantity_sold, m.total_revenue,
       m.avg_order_value, TIMESTAMP '2026-04-26 00:00:00' AS last_updated
FROM stage_products p LEFT JOIN m ON p.product_id = m.product_id
