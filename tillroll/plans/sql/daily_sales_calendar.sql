-- requires: daily_sales_summary
SELECT CAST(d.sales_date AS DATE) AS sales_date,
       COALESCE(s.total_transactions, 0) AS total_transactions,
       COALESCE(s.unique_customers, 0) AS unique_customers,
       CASE WHEN s.sales_date IS NULL THEN CAST(0 AS DECIMAL(35,6)) ELSE s.total_revenue END AS total_revenue,
       CASE WHEN s.sales_date IS NULL THEN 0 ELSE s.total_quantity_sold END AS total_quantity_sold,
       s.sales_date IS NOT NULL AS has_sales
FROM (SELECT CAST(range AS DATE) AS sales_date
      FROM range(DATE '2024-01-01', DATE '2026-04-26', INTERVAL 1 DAY)) d
LEFT JOIN daily_sales_summary s ON s.sales_date = d.sales_date
