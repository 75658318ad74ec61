-- requires: daily_sales_summary
SELECT max(sales_date) AS newest_sales_date,
       CAST(datediff('day', max(sales_date), DATE '2026-04-26') AS INTEGER) AS days_behind,
       COALESCE(max(sales_date) >= CAST(DATE '2026-04-26' - INTERVAL 2 DAY AS DATE), false) AS fresh
FROM daily_sales_summary
