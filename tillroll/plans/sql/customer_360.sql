-- requires: dim_customers, customer_order_history
WITH fav AS (
  SELECT customer_id, category AS favourite_category FROM (
    SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category ASC) AS rn
    FROM customer_order_history WHERE category IS NOT NULL GROUP BY customer_id, category) t
  WHERE rn = 1
), latest AS (
  SELECT customer_id, order_id AS latest_order_id FROM customer_order_history WHERE recency_rank = 1
)
SELECT d.customer_key, d.customer_id, d.customer_name, d.customer_segment, d.lifetime_value, d.last_order_date,
       f.favourite_category, l.latest_order_id
FROM dim_customers d LEFT JOIN fav f ON d.customer_id = f.customer_id
LEFT JOIN latest l ON d.customer_id = l.customer_id
