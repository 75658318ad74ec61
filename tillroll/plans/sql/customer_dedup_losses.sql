-- requires: stage_customers, stage_orders
SELECT p.customer_id, p.email, k.id AS kept_id,
       COALESCE((SELECT count(*) FROM stage_orders o WHERE o.customer_id = p.customer_id), 0) AS staged_orders
FROM (SELECT DISTINCT customer_id, email FROM raw_customers) p
JOIN stage_customers k ON p.email IS NOT DISTINCT FROM k.email
WHERE p.customer_id <> k.id
