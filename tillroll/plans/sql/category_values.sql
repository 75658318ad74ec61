-- requires: stage_products
SELECT DISTINCT category FROM stage_products
