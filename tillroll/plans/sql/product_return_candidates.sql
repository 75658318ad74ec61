WITH loads AS (
  SELECT order_id, product_id, amount, _ingested_at,
         min(_ingested_at) OVER (PARTITION BY order_id, product_id) AS first_load
  FROM raw_orders WHERE order_id IS NOT NULL),
amounts AS (
  SELECT order_id, product_id, min(amount) FILTER (_ingested_at = first_load) AS a,
         min(amount) FILTER (_ingested_at > first_load AND _ingested_at <= first_load + INTERVAL 168 HOUR) AS b
  FROM loads GROUP BY order_id, product_id)
SELECT product_id, count(*) AS candidate_orders, sum(a) AS first_amount, sum(b) AS resent_amount,
       sum(a) - sum(b) AS reduction
FROM amounts WHERE b < a GROUP BY product_id
