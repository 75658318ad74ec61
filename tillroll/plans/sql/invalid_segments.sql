-- requires: dim_customers
SELECT * FROM dim_customers
WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('VIP', 'Regular', 'Active', 'Inactive')
