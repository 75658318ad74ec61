-- requires: fact_sales
SELECT sales_year, sales_quarter, count(DISTINCT sales_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(sale_amount) AS revenue
FROM fact_sales GROUP BY sales_year, sales_quarter
