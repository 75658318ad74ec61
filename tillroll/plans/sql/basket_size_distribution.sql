-- requires: stage_orders
WITH counts AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, quantity, count(*) AS order_rows
  FROM stage_orders WHERE quantity IS NOT NULL GROUP BY 1, 2
)
SELECT order_month, quantity, order_rows,
       CAST(order_rows AS DOUBLE) / sum(order_rows) OVER (PARTITION BY order_month) AS share
FROM counts
