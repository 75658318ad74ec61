-- requires: stage_products
SELECT array_to_string(
         CASE WHEN bool_or(category IS NULL) THEN ['None'] ELSE [] END
         || list_sort(list(category) FILTER (WHERE category IS NOT NULL)), ', ') AS value_list,
       count(*) AS value_count
FROM (SELECT DISTINCT category FROM stage_products) d
