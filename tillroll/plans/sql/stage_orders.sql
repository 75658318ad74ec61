SELECT order_id, customer_id, product_id, order_date, amount, quantity, discount,
       CAST(CASE WHEN discount > 0 THEN amount * (1 - discount) ELSE amount END AS DECIMAL(25,6)) AS final_amount,
       created_at, _ingested_at
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
