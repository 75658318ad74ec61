-- requires: stage_orders, stage_products
SELECT row_number() OVER (ORDER BY o.order_id ASC NULLS FIRST, o.customer_id ASC NULLS FIRST,
                                   o.order_date ASC NULLS FIRST, o.final_amount ASC NULLS FIRST,
                                   o.quantity ASC NULLS FIRST, p.product_name ASC NULLS FIRST,
                                   p.category ASC NULLS FIRST, p.price ASC NULLS FIRST,
                                   p.gross_margin ASC NULLS FIRST) AS sales_key,
       o.order_id AS sales_id, o.customer_id, o.order_date, o.final_amount AS sale_amount, o.quantity,
       p.product_name, p.category, p.price, p.gross_margin,
       CAST(year(o.order_date) AS INTEGER) AS sales_year, CAST(month(o.order_date) AS INTEGER) AS sales_month,
       CAST(quarter(o.order_date) AS INTEGER) AS sales_quarter,
       CAST(dayofweek(o.order_date) AS INTEGER) AS sales_dayofweek,
       TIMESTAMP '2026-04-26 00:00:00' AS last_updated
FROM stage_orders o LEFT JOIN stage_products p ON o.product_id = p.product_id
