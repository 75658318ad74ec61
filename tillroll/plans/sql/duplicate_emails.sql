SELECT email, count(*) AS row_count FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
