-- requires: order_metrics
SELECT order_date, order_value_segment, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
       sum(final_amount) AS revenue
FROM order_metrics GROUP BY order_date, order_value_segment
