-- requires: stage_customers, stage_products, stage_orders, dim_customers, fact_sales, daily_sales_summary, product_performance
WITH stg_customers AS (SELECT * FROM stage_customers), stg_products AS (SELECT * FROM stage_products),
stg_orders AS (SELECT * FROM stage_orders), gold_dim_customers AS (SELECT * FROM dim_customers),
gold_fact_sales AS (SELECT * FROM fact_sales), gold_summary_daily_sales AS (SELECT * FROM daily_sales_summary),
gold_product_performance AS (SELECT * FROM product_performance),
checks AS (
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM raw_customers
UNION ALL
SELECT 'raw_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) d)
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d)
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_customers' AS table_name, 'id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM stg_customers
UNION ALL
SELECT 'stg_customers', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM stg_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM stg_orders
UNION ALL
SELECT 'stg_orders', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) d)
UNION ALL
SELECT 'gold_dim_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM gold_dim_customers
UNION ALL
SELECT 'gold_dim_customers', 'customer_key', 'unique', (SELECT count(*) FROM (SELECT customer_key FROM gold_dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'gold_fact_sales' AS table_name, 'sales_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE sales_key IS NULL) AS failures FROM gold_fact_sales
UNION ALL
SELECT 'gold_fact_sales', 'sales_key', 'unique', (SELECT count(*) FROM (SELECT sales_key FROM gold_fact_sales WHERE sales_key IS NOT NULL GROUP BY sales_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'gold_summary_daily_sales' AS table_name, 'sales_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE sales_date IS NULL) AS failures FROM gold_summary_daily_sales
UNION ALL
SELECT 'gold_summary_daily_sales', 'sales_date', 'unique', (SELECT count(*) FROM (SELECT sales_date FROM gold_summary_daily_sales WHERE sales_date IS NOT NULL GROUP BY sales_date HAVING count(*) > 1) d)
UNION ALL
SELECT 'gold_product_performance' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM gold_product_performance
UNION ALL
SELECT 'gold_product_performance', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM gold_product_performance WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d)
UNION ALL
SELECT 'raw_customers', 'email', 'unique', (SELECT count(*) FROM (SELECT email FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_customers', 'email', 'unique', (SELECT count(*) FROM (SELECT email FROM stg_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) d)
UNION ALL
SELECT 'raw_products' AS table_name, 'price' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE price IS NULL) AS failures FROM raw_products
UNION ALL
SELECT 'raw_orders' AS table_name, 'amount' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE amount IS NULL) AS failures FROM raw_orders
UNION ALL
SELECT 'stg_customers' AS table_name, 'name' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE name IS NULL) AS failures FROM stg_customers
UNION ALL
SELECT 'raw_products', 'price', 'accepted_range', count(*) FILTER (WHERE price < 0) FROM raw_products
UNION ALL
SELECT 'raw_orders', 'amount', 'accepted_range', count(*) FILTER (WHERE amount < 0) FROM raw_orders
UNION ALL
SELECT 'stg_products', 'price', 'accepted_range', count(*) FILTER (WHERE price < 0) FROM stg_products
UNION ALL
SELECT 'raw_orders', 'customer_id', 'relationships', count(*) FROM raw_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'gold_dim_customers', 'customer_segment', 'accepted_values', count(DISTINCT customer_segment) FILTER (WHERE customer_segment NOT IN ('VIP', 'Regular', 'Active', 'Inactive')) FROM gold_dim_customers
UNION ALL
SELECT 'gold_dim_customers', 'customer_segment', 'customer_segment_values', count(*) FILTER (WHERE customer_segment NOT IN ('VIP', 'Regular', 'Active', 'Inactive')) FROM gold_dim_customers
UNION ALL
SELECT 'gold_fact_sales', 'sale_amount', 'sales_amount_positive', count(*) FILTER (WHERE sale_amount < 0) FROM gold_fact_sales
UNION ALL
SELECT 'gold_summary_daily_sales', 'sales_date', 'daily_sales_freshness', CASE WHEN max(sales_date) IS NULL OR max(sales_date) < DATE '2026-04-24' THEN 1 ELSE 0 END FROM gold_summary_daily_sales
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
