SELECT * FROM raw_orders WHERE amount < 0
