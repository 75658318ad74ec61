-- requires: stage_orders
SELECT order_date AS sales_date,
       count(DISTINCT order_id) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       sum(final_amount) AS total_revenue,
       CAST(sum(final_amount) AS DOUBLE) / NULLIF(count(final_amount), 0) AS avg_transaction_value,
       min(final_amount) AS min_order_value,
       max(final_amount) AS max_order_value,
       sum(quantity) AS total_quantity_sold,
       TIMESTAMP '2026-04-26 00:00:00' AS last_updated
FROM stage_orders
GROUP BY order_date
ORDER BY sales_date DESC
