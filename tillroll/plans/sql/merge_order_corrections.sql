SELECT order_id, customer_id, product_id, order_date, amount, quantity, discount, created_at, _ingested_at, _source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST,
                               product_id DESC NULLS LAST, order_date DESC NULLS LAST, amount DESC NULLS LAST,
                               quantity DESC NULLS LAST, discount DESC NULLS LAST, created_at DESC NULLS LAST,
                               _source_file DESC NULLS LAST) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL
) r WHERE rn = 1
