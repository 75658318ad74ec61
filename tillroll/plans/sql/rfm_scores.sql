-- requires: dim_customers
WITH base AS (
  SELECT customer_key, days_since_last_order, total_orders, lifetime_value, count(*) OVER () AS n
  FROM dim_customers WHERE total_orders > 0 AND lifetime_value IS NOT NULL
), ranked AS (
  SELECT customer_key, n,
         rank() OVER (ORDER BY days_since_last_order DESC) AS r_rank,
         rank() OVER (ORDER BY total_orders ASC) AS f_rank,
         rank() OVER (ORDER BY lifetime_value ASC) AS m_rank
  FROM base
)
SELECT customer_key,
       CAST(1 + floor(5 * (r_rank - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (f_rank - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (m_rank - 1) / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5 * (r_rank - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * (f_rank - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * (m_rank - 1) / n) AS INTEGER) AS VARCHAR) AS rfm
FROM ranked
