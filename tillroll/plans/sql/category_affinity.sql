-- requires: stage_orders, stage_products
WITH bought AS (
  SELECT DISTINCT o.customer_id, p.category
  FROM stage_orders o JOIN stage_products p ON o.product_id = p.product_id
  WHERE p.category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.customer_id) AS customers
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category < b.category
GROUP BY 1, 2
