-- requires: stage_orders
SELECT order_id, customer_id, order_date,
       md5(CAST(order_id AS VARCHAR) || '||' || CAST(customer_id AS VARCHAR) || '||' || CAST(order_date AS VARCHAR)) AS hash_key
FROM stage_orders
