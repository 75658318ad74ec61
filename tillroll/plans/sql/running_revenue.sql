-- requires: daily_sales_summary
SELECT sales_date, total_revenue AS daily_revenue,
       CAST(COALESCE(sum(total_revenue) OVER (ORDER BY sales_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            AS DECIMAL(38,6)) AS cumulative_revenue
FROM daily_sales_summary
