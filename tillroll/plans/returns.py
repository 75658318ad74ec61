"""What orders brought in once corrections and refunds are taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import latest_per_key
from tillroll.plans.audits import merge_latest_orders, order_corrections_audit
from tillroll.plans.staging import stage_orders


def refunds_per_order(raw_returns: DataFrame) -> DataFrame:
    """``order_id``, ``return_count`` and ``refunded`` of every order with returns.

    Only the newest load of a return counts; a missing refund is worth nothing.
    """
    newest = [F.col(c).desc_nulls_last() for c in ("_ingested_at", "order_id", "refund_amount")]
    returns = latest_per_key(raw_returns, ["return_id"], newest)
    return returns.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("*").alias("return_count"), F.sum(F.coalesce("refund_amount", F.lit(0))).alias("refunded"))


def order_net_sales(raw_orders: DataFrame, raw_returns: DataFrame) -> DataFrame:
    """One row per current order: its final amount, refunds and what is left.

    ``corrected`` marks orders that were sent again with another amount, which is
    no return.  Everything is grouped by order id first, so the joins find at most
    one row per order and no order is repeated.
    """
    orders = stage_orders(merge_latest_orders(None, raw_orders))
    audited = order_corrections_audit(raw_orders).select("order_id", F.lit(True).alias("corrected"))
    refunded = F.coalesce("refunded", F.lit(0)).cast("decimal(28,2)")
    return (orders.join(audited, "order_id", "left").join(refunds_per_order(raw_returns), "order_id", "left")
                  .select("order_id", "customer_id", "product_id", "order_date", "final_amount",
                          F.coalesce("corrected", F.lit(False)).alias("corrected"),
                          F.coalesce("return_count", F.lit(0)).cast("bigint").alias("return_count"),
                          refunded.alias("refunded"), (F.col("final_amount") - refunded).alias("net_amount")))
