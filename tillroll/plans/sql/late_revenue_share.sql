-- requires: stage_orders
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       sum(final_amount) AS revenue,
       COALESCE(sum(final_amount) FILTER (WHERE datediff('day', order_date, CAST(_ingested_at AS DATE)) > 2), 0) AS late_revenue,
       count(*) FILTER (WHERE datediff('day', order_date, CAST(_ingested_at AS DATE)) > 2) AS late_rows,
       CAST(COALESCE(sum(final_amount) FILTER (WHERE datediff('day', order_date, CAST(_ingested_at AS DATE)) > 2), 0) AS DOUBLE)
         / NULLIF(CAST(sum(final_amount) AS DOUBLE), 0) AS late_share
FROM stage_orders GROUP BY 1
