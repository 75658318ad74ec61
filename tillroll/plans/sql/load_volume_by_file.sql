SELECT _source_file, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM raw_orders GROUP BY _source_file
