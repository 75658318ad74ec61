SELECT customer_id AS id, name, email, city, state, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY email
                               ORDER BY created_at DESC NULLS FIRST, customer_id ASC, _ingested_at DESC) AS rn
  FROM raw_customers
) ranked
WHERE rn = 1
