SELECT product_id, product_name, category, price, cost,
       COALESCE(gross_margin,
                CASE WHEN price <> 0 THEN CAST(price - cost AS DOUBLE) / CAST(price AS DOUBLE) END) AS gross_margin
FROM raw_products
WHERE product_id IS NOT NULL AND (price IS NULL OR price >= 0)
