-- requires: order_metrics
SELECT category, count(*) AS order_rows, sum(final_amount) AS revenue, sum(profit) AS total_profit,
       sum(profit) / NULLIF(CAST(sum(CASE WHEN profit IS NOT NULL THEN final_amount END) AS DOUBLE), 0) AS profit_margin
FROM order_metrics GROUP BY category
