SELECT order_date,
       count(*) FILTER (WHERE lag > 2) AS late_rows,
       count(*) AS total_rows,
       CAST(max(lag) FILTER (WHERE lag > 2) AS INTEGER) AS max_lag_days,
       max(_ingested_at) FILTER (WHERE lag > 2) AS last_ingested_at
FROM (SELECT order_date, _ingested_at, datediff('day', order_date, CAST(_ingested_at AS DATE)) AS lag
      FROM raw_orders WHERE order_date IS NOT NULL) r
GROUP BY order_date
HAVING count(*) FILTER (WHERE lag > 2) > 0
