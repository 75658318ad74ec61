-- requires: fact_sales
SELECT sales_year, sales_month, category, count(DISTINCT sales_id) AS orders, sum(sale_amount) AS revenue,
       sum(quantity) AS units
FROM fact_sales GROUP BY sales_year, sales_month, category
