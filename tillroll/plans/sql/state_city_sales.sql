-- requires: dim_customers
SELECT state, city, count(*) AS customers, count(*) FILTER (WHERE total_orders > 0) AS active_customers,
       sum(total_orders) AS orders, sum(lifetime_value) AS lifetime_value
FROM dim_customers GROUP BY state, city
