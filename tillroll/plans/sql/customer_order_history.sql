-- requires: stage_customers, stage_orders, stage_products
SELECT c.id AS customer_id, c.name AS customer_name, o.order_id, o.order_date, o.final_amount, o.quantity,
       p.category, p.price, p.gross_margin,
       CAST(row_number() OVER (PARTITION BY c.id
                          ORDER BY o.order_date DESC NULLS FIRST, o.order_id ASC NULLS FIRST,
                                   o.final_amount ASC NULLS FIRST, o.quantity ASC NULLS FIRST,
                                   p.category ASC NULLS FIRST, p.price ASC NULLS FIRST,
                                   p.gross_margin ASC NULLS FIRST) AS INTEGER) AS recency_rank
FROM stage_customers c
LEFT JOIN stage_orders o ON c.id = o.customer_id
LEFT JOIN stage_products p ON o.product_id = p.product_id
