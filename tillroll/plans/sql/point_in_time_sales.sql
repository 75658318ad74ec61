-- requires: stage_orders
WITH versions AS (
  SELECT DISTINCT ON (product_id, _ingested_at) * FROM raw_products WHERE price IS NULL OR price >= 0),
numbered AS (SELECT row_number() OVER () AS row_id, * FROM stage_orders),
ranked AS (
  SELECT o.*, v.product_name, v.category, v.price, v.cost, v._ingested_at AS version_loaded_at,
         row_number() OVER (PARTITION BY o.row_id ORDER BY
           CAST(v._ingested_at AS DATE) <= o.order_date DESC,
           CASE WHEN CAST(v._ingested_at AS DATE) <= o.order_date THEN v._ingested_at END DESC,
           v._ingested_at) AS choice
  FROM numbered o LEFT JOIN versions v ON o.product_id = v.product_id)
SELECT order_id, customer_id, product_id, order_date, final_amount, quantity, product_name, category, price, cost,
       CAST(final_amount AS DOUBLE)
         - (CAST(final_amount AS DOUBLE) / CAST(price + 0.01 AS DOUBLE)) * CAST(cost AS DOUBLE) AS profit,
       version_loaded_at
FROM ranked WHERE choice = 1
