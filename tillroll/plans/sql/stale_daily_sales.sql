-- requires: daily_sales_summary
SELECT sales_date, total_revenue FROM daily_sales_summary WHERE sales_date < DATE '2026-04-26' - INTERVAL 2 DAY
