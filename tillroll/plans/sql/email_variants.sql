SELECT lower(trim(email)) AS normalized_email, count(DISTINCT email) AS spellings,
       count(DISTINCT customer_id) AS customers, count(*) AS row_count
FROM raw_customers WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT email) > 1
