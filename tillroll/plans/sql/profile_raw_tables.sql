SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_count, count(DISTINCT email) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city IS NULL) AS null_count, count(DISTINCT city) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state IS NULL) AS null_count, count(DISTINCT state) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, '_ingested_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE _ingested_at IS NULL) AS null_count, count(DISTINCT _ingested_at) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_name IS NULL) AS null_count, count(DISTINCT product_name) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) AS null_count, count(DISTINCT category) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE price IS NULL) AS null_count, count(DISTINCT price) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'cost' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cost IS NULL) AS null_count, count(DISTINCT cost) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'gross_margin' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE gross_margin IS NULL) AS null_count, count(DISTINCT gross_margin) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, '_ingested_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE _ingested_at IS NULL) AS null_count, count(DISTINCT _ingested_at) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_date IS NULL) AS null_count, count(DISTINCT order_date) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count, count(DISTINCT amount) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE quantity IS NULL) AS null_count, count(DISTINCT quantity) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'discount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE discount IS NULL) AS null_count, count(DISTINCT discount) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, '_ingested_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE _ingested_at IS NULL) AS null_count, count(DISTINCT _ingested_at) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, '_source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE _source_file IS NULL) AS null_count, count(DISTINCT _source_file) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'landing_files' AS table_name, 'file_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE file_id IS NULL) AS null_count, count(DISTINCT file_id) AS distinct_count FROM landing_files
UNION ALL
SELECT 'landing_files' AS table_name, 'folder' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE folder IS NULL) AS null_count, count(DISTINCT folder) AS distinct_count FROM landing_files
UNION ALL
SELECT 'landing_files' AS table_name, 'file_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE file_name IS NULL) AS null_count, count(DISTINCT file_name) AS distinct_count FROM landing_files
UNION ALL
SELECT 'landing_files' AS table_name, 'body' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE body IS NULL) AS null_count, count(DISTINCT body) AS distinct_count FROM landing_files
UNION ALL
SELECT 'landing_files' AS table_name, 'arrived_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE arrived_at IS NULL) AS null_count, count(DISTINCT arrived_at) AS distinct_count FROM landing_files
