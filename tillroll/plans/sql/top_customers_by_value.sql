-- requires: dim_customers
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_key ASC) AS INTEGER) AS value_rank,
         customer_key, customer_id, customer_name, total_orders, lifetime_value, customer_segment
  FROM dim_customers WHERE lifetime_value IS NOT NULL
) ranked WHERE value_rank <= 100
