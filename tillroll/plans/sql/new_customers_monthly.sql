-- requires: stage_customers
SELECT CAST(date_trunc('month', created_at) AS DATE) AS signup_month, count(*) AS new_customers,
       count(email) AS with_email
FROM stage_customers GROUP BY 1
