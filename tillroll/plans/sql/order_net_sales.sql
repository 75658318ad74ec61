-- requires: merge_order_corrections, order_corrections_audit
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.final_amount,
       o.order_id IN (SELECT order_id FROM order_corrections_audit) AS corrected,
       coalesce(r.return_count, 0) AS return_count, coalesce(r.refunded, 0) AS refunded,
       o.final_amount - coalesce(r.refunded, 0) AS net_amount
FROM (SELECT *, CASE WHEN discount > 0 THEN amount * (1 - discount) ELSE amount END AS final_amount
      FROM merge_order_corrections WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) o
LEFT JOIN (
  SELECT order_id, count(*) AS return_count, sum(coalesce(refund_amount, 0)) AS refunded
  FROM (SELECT DISTINCT t.* FROM raw_returns t
        WHERE t._ingested_at = (SELECT max(u._ingested_at) FROM raw_returns u WHERE u.return_id = t.return_id)) latest
  GROUP BY order_id
) r ON r.order_id = o.order_id
