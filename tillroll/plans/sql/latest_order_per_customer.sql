-- requires: customer_order_history
SELECT customer_id, customer_name, order_id, order_date, final_amount, quantity, category, price, gross_margin
FROM customer_order_history WHERE recency_rank = 1 AND order_id IS NOT NULL
