SELECT product_id, count(*) AS row_count FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
