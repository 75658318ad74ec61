-- requires: dim_customers
SELECT customer_segment, count(*) AS customers, sum(total_orders) AS orders, sum(lifetime_value) AS lifetime_value,
       CAST(sum(lifetime_value) AS DOUBLE) / NULLIF(count(lifetime_value), 0) AS avg_lifetime_value
FROM dim_customers GROUP BY customer_segment
