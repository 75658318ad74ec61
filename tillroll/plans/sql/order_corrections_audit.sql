WITH r AS (SELECT * FROM raw_orders WHERE order_id IS NOT NULL),
g AS (
  SELECT order_id, count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS amounts,
         count(DISTINCT _ingested_at) AS loads, min(_ingested_at) AS first_ingested_at,
         max(_ingested_at) AS last_ingested_at
  FROM r GROUP BY order_id
)
SELECT g.order_id, g.loads, g.first_ingested_at, g.last_ingested_at,
       (SELECT r.amount FROM r WHERE r.order_id = g.order_id AND r._ingested_at = g.first_ingested_at
        ORDER BY r.amount ASC NULLS FIRST LIMIT 1) AS first_amount,
       (SELECT r.amount FROM r WHERE r.order_id = g.order_id AND r._ingested_at = g.last_ingested_at
        ORDER BY r.amount DESC NULLS LAST LIMIT 1) AS last_amount
FROM g WHERE g.amounts >= 2
