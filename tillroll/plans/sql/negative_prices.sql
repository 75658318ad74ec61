SELECT * FROM raw_products WHERE price < 0
