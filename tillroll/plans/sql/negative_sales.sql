-- requires: fact_sales
SELECT * FROM fact_sales WHERE sale_amount < 0
