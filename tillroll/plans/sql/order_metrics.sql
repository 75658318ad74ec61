-- requires: stage_orders, stage_products
SELECT o.order_id, o.customer_id, o.order_date, o.final_amount, o.quantity, p.category, p.product_name,
       p.gross_margin,
       CASE WHEN CAST(p.price + 0.01 AS DOUBLE) <> 0
            THEN CAST(o.final_amount AS DOUBLE)
                 - (CAST(o.final_amount AS DOUBLE) / CAST(p.price + 0.01 AS DOUBLE)) * CAST(p.cost AS DOUBLE)
       END AS profit,
       CASE WHEN o.final_amount >= 1000 THEN 'High Value' WHEN o.final_amount >= 500 THEN 'Medium Value'
            ELSE 'Low Value' END AS order_value_segment
FROM stage_orders o LEFT JOIN stage_products p ON o.product_id = p.product_id
