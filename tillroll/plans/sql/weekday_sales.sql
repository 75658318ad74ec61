-- requires: fact_sales
SELECT sales_dayofweek, count(*) AS fact_rows, sum(sale_amount) AS revenue,
       CAST(sum(sale_amount) AS DOUBLE) / NULLIF(count(sale_amount), 0) AS avg_sale
FROM fact_sales GROUP BY sales_dayofweek
