-- requires: stage_orders
WITH RECURSIVE links AS (
  SELECT DISTINCT customer_id, nullif(lower(trim(email, ' ')), '') AS email FROM raw_customers
), pairs AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM links a JOIN links b USING (email)
), reached AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM links
  UNION SELECT reached.a, pairs.b FROM reached JOIN pairs ON reached.b = pairs.a
), people AS (
  SELECT a AS customer_id, min(b) AS person_id FROM reached GROUP BY a
), ids AS (
  SELECT person_id, list(customer_id ORDER BY customer_id) AS customer_ids FROM people GROUP BY person_id
)
SELECT person_id, customer_ids, count(DISTINCT order_id) AS total_orders, sum(final_amount) AS lifetime_value
FROM ids JOIN people USING (person_id) LEFT JOIN stage_orders USING (customer_id)
GROUP BY person_id, customer_ids
