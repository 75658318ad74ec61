-- requires: fact_sales
SELECT category, product_rank, product_name, revenue FROM (
  SELECT category, product_name, revenue,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_name ASC) AS INTEGER) AS product_rank
  FROM (SELECT category, product_name, sum(sale_amount) AS revenue FROM fact_sales
        WHERE product_name IS NOT NULL GROUP BY category, product_name) g
  WHERE revenue IS NOT NULL
) ranked WHERE product_rank <= 5
