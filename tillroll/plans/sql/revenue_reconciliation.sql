-- requires: stage_orders, fact_sales, daily_sales_summary, dim_customers
SELECT CAST(s.v AS DECIMAL(38,6)) AS staged_revenue, CAST(f.v AS DECIMAL(38,6)) AS fact_revenue,
       CAST(d.v AS DECIMAL(38,6)) AS summary_revenue, CAST(c.v AS DECIMAL(38,6)) AS dimension_revenue,
       CAST(s.v - c.v AS DECIMAL(38,6)) AS unattributed
FROM (SELECT COALESCE(sum(final_amount), 0) AS v FROM stage_orders) s,
     (SELECT COALESCE(sum(sale_amount), 0) AS v FROM fact_sales) f,
     (SELECT COALESCE(sum(total_revenue), 0) AS v FROM daily_sales_summary) d,
     (SELECT COALESCE(sum(lifetime_value), 0) AS v FROM dim_customers) c
