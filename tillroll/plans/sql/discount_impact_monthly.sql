-- requires: stage_orders
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       sum(amount) AS gross, sum(final_amount) AS net, sum(amount) - sum(final_amount) AS discount_given,
       count(*) FILTER (WHERE final_amount <> amount) AS discounted_rows
FROM stage_orders WHERE amount IS NOT NULL
GROUP BY 1, 2
