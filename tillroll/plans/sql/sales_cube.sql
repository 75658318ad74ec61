-- requires: fact_sales, dim_customers
SELECT CASE WHEN grouping(sales_year, category, state) = 7 THEN 'total' ELSE concat_ws('+',
         CASE WHEN grouping(sales_year) = 0 THEN 'sales_year' END, CASE WHEN grouping(sales_month) = 0 THEN 'sales_month' END,
         CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(state) = 0 THEN 'state' END) END AS level,
       sales_year, sales_month, category, state, count(DISTINCT sales_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(sale_amount) AS revenue, sum(quantity) AS units
FROM (SELECT f.*, d.state FROM fact_sales f LEFT JOIN dim_customers d USING (customer_id))
GROUP BY GROUPING SETS (
  (), (category), (state), (category, state),
  (sales_year), (sales_year, category), (sales_year, state), (sales_year, category, state),
  (sales_year, sales_month), (sales_year, sales_month, category), (sales_year, sales_month, state),
  (sales_year, sales_month, category, state))
