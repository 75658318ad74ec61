SELECT order_id, count(*) AS row_count FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
