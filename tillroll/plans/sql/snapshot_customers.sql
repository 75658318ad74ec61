WITH loads AS (
  SELECT DISTINCT customer_id, name, email, city, state, created_at, _ingested_at FROM raw_customers
), steps AS (
  SELECT *, lag({'n': name, 'e': email, 'c': city, 's': state, 't': created_at}) OVER w AS before,
         row_number() OVER w AS load FROM loads WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at)
)
SELECT customer_id, name, email, city, state, created_at, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS valid_to
FROM steps
WHERE load = 1 OR before.n IS DISTINCT FROM name OR before.e IS DISTINCT FROM email OR before.c IS DISTINCT FROM city
   OR before.s IS DISTINCT FROM state OR before.t IS DISTINCT FROM created_at
