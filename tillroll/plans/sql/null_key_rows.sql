SELECT * FROM raw_orders WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
