WITH r AS (SELECT * FROM raw_products WHERE product_id IS NOT NULL),
g AS (
  SELECT product_id, count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS prices,
         count(DISTINCT _ingested_at) AS loads, min(_ingested_at) AS first_at, max(_ingested_at) AS last_at
  FROM r GROUP BY product_id
)
SELECT g.product_id, g.loads,
       (SELECT r.price FROM r WHERE r.product_id = g.product_id AND r._ingested_at = g.first_at
        ORDER BY r.price ASC NULLS FIRST LIMIT 1) AS first_price,
       (SELECT r.price FROM r WHERE r.product_id = g.product_id AND r._ingested_at = g.last_at
        ORDER BY r.price DESC NULLS LAST LIMIT 1) AS last_price
FROM g WHERE g.prices >= 2
