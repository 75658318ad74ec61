SELECT * FROM raw_orders WHERE order_id IS NULL
