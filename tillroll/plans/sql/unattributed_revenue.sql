-- requires: stage_customers, stage_orders
SELECT order_date, count(*) AS order_rows, count(DISTINCT customer_id) AS customers, sum(final_amount) AS revenue
FROM stage_orders o
WHERE NOT EXISTS (SELECT 1 FROM stage_customers c WHERE c.id = o.customer_id)
GROUP BY order_date
