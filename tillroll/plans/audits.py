"""Audits of the raw tables: load lateness, load volume, corrections, dedup
losses, quarantine and the order merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregate import aggregate_with_distinct
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.quality import unique
from tillroll.schemas import RAW_ORDERS

ORDER_COLUMNS = [f.name for f in RAW_ORDERS.fields]

# Quarantine reason codes, one per declared order rule.
REASON_NULL_ORDER_ID = "null_order_id"
REASON_DUPLICATE_ORDER_ID = "duplicate_order_id"
REASON_NULL_CUSTOMER_ID = "null_customer_id"
REASON_NULL_ORDER_DATE = "null_order_date"
REASON_NULL_AMOUNT = "null_amount"
REASON_NEGATIVE_AMOUNT = "negative_amount"
REASON_UNKNOWN_CUSTOMER = "unknown_customer"


def late_arrivals(raw_orders: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Per order date, rows loaded more than ``max_lag_days`` after the order."""
    lag = F.datediff(F.to_date("_ingested_at"), F.col("order_date"))
    rows = raw_orders.where(F.col("order_date").isNotNull()).select(
        "order_date", "_ingested_at", lag.alias("lag"))
    late = F.col("lag") > max_lag_days
    return (rows.groupBy("order_date").agg(
                F.count_if(late).alias("late_rows"),
                F.count(F.lit(1)).alias("total_rows"),
                F.max(F.when(late, F.col("lag"))).cast("int").alias("max_lag_days"),
                F.max(F.when(late, F.col("_ingested_at"))).alias("last_ingested_at"))
            .where(F.col("late_rows") > 0))


def load_volume_by_file(raw_orders: DataFrame) -> DataFrame:
    """Rows, distinct orders, order-date range and load times per source file."""
    return raw_orders.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"))


def order_corrections_audit(raw_orders: DataFrame) -> DataFrame:
    """Orders re-sent with different amounts: loads, first and last amounts.

    ``min``/``max`` over (load time, has-amount, amount) structs pick the
    first load's smallest amount and the last load's greatest amount (NULL
    lowest) in one partial aggregate per order id.
    """
    rows = raw_orders.where(F.col("order_id").isNotNull())
    first = F.min(F.struct("_ingested_at", F.col("amount").isNotNull().alias("h"), "amount"))
    last = F.max(F.struct("_ingested_at", F.col("amount").isNotNull().alias("h"), "amount"))
    grouped = rows.groupBy("order_id").agg(
        F.min("amount").alias("__least"), F.max("amount").alias("__greatest"),
        F.max(F.col("amount").isNull()).alias("__null_amount"),
        F.size(F.collect_set("_ingested_at")).cast("bigint").alias("loads"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        first.alias("__first"), last.alias("__last"))
    # Two amounts differ, or one is missing beside another.
    return (grouped.where((F.col("__least") < F.col("__greatest"))
                          | (F.col("__null_amount") & F.col("__least").isNotNull()))
            .select("order_id", "loads", "first_ingested_at", "last_ingested_at",
                    F.col("__first.amount").alias("first_amount"),
                    F.col("__last.amount").alias("last_amount")))


def product_return_candidates(raw_orders: DataFrame, days: int = 7) -> DataFrame:
    """Per product, orders re-sent with a lower amount soon after their first load.

    A first load's least amount is compared with the least one loaded up to
    ``days`` later.  A missing amount makes no candidate.
    """
    order = Window.partitionBy("order_id", "product_id")
    rows = raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "amount", "_ingested_at",
        F.min("_ingested_at").over(order).alias("first_load"))
    first = F.col("_ingested_at") == F.col("first_load")
    soon = F.col("_ingested_at") <= F.col("first_load") + F.expr(f"interval {int(days) * 24} hours")
    amounts = rows.groupBy("order_id", "product_id").agg(
        F.min(F.when(first, F.col("amount"))).alias("first"),
        F.min(F.when(~first & soon, F.col("amount"))).alias("resent"))
    return (amounts.where(F.col("resent") < F.col("first")).groupBy("product_id")
                   .agg(F.count("*").alias("candidate_orders"), F.sum("first").alias("first_amount"),
                        F.sum("resent").alias("resent_amount"))
                   .withColumn("reduction", F.col("first_amount") - F.col("resent_amount")))


def customer_dedup_losses(raw_customers: DataFrame, customers: DataFrame,
                          orders: DataFrame) -> DataFrame:
    """Raw (customer_id, email) pairs dropped by dedup, their survivor, and
    the staged order rows left unattributed to them."""
    pairs = raw_customers.select("customer_id", "email").distinct()
    kept = customers.select(F.col("email").alias("__email"), F.col("id").alias("kept_id"))
    lost = (pairs.join(kept, pairs["email"].eqNullSafe(kept["__email"]), "inner")
                 .where(F.col("customer_id") != F.col("kept_id")))
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__n"))
    return lost.join(counts, "customer_id", "left").select(
        "customer_id", "email", "kept_id",
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("staged_orders"))


def unattributed_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per day, staged revenue whose customer is not a kept customer id."""
    kept = customers.select(F.col("id").alias("customer_id"))
    lost = orders.join(kept, "customer_id", "left_anti")
    return lost.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("final_amount").alias("revenue"))


def order_reasons(raw_orders: DataFrame, raw_customers: DataFrame,
                  check_duplicates: bool = True) -> DataFrame:
    """Raw orders with ``reasons``: the sorted codes of the rules each breaks.

    Duplicate ids and known customers are looked up in de-duplicated key
    tables (aggregates), left-joined so every raw row, repeats included,
    keeps exactly one output row.
    """
    rows = raw_orders
    if check_duplicates:
        dup = unique(raw_orders, "order_id", "__dup_n").select(
            F.col("order_id").alias("__dup_id"), F.lit(True).alias("__dup"))
        rows = rows.join(dup, rows["order_id"] == dup["__dup_id"], "left")
    known = (raw_customers.where(F.col("customer_id").isNotNull())
                          .select(F.col("customer_id").alias("__cust_id")).distinct()
                          .withColumn("__known", F.lit(True)))
    rows = rows.join(known, rows["customer_id"].eqNullSafe(known["__cust_id"]), "left")
    rules = [
        (F.col("order_id").isNull(), REASON_NULL_ORDER_ID),
        (F.col("customer_id").isNull(), REASON_NULL_CUSTOMER_ID),
        (F.col("order_date").isNull(), REASON_NULL_ORDER_DATE),
        (F.col("amount").isNull(), REASON_NULL_AMOUNT),
        (F.col("amount") < 0, REASON_NEGATIVE_AMOUNT),
        (F.col("customer_id").isNotNull() & F.col("__known").isNull(), REASON_UNKNOWN_CUSTOMER),
    ]
    if check_duplicates:
        rules.append((F.col("__dup").isNotNull(), REASON_DUPLICATE_ORDER_ID))
    reasons = F.array_sort(F.array_compact(F.array(
        *[F.when(cond, F.lit(code)) for cond, code in rules])))
    return rows.select(*ORDER_COLUMNS, reasons.alias("reasons"))


def quarantine_split(raw_orders: DataFrame, raw_customers: DataFrame,
                     check_duplicates: bool = True) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows breaking no rule, and rows with their reasons.

    Together they are exactly the input rows.
    """
    tagged = order_reasons(raw_orders, raw_customers, check_duplicates)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return clean, quarantined


def merge_latest_orders(current: DataFrame | None, load: DataFrame) -> DataFrame:
    """Merge a load of raw orders into the current orders (one row per id).

    The newest ``_ingested_at`` wins; rows tied on id and load time resolve
    to the greatest values column by column (NULL lowest), so the merge is
    associative and re-applying a load changes nothing.  Rows without an
    order id are not merged.
    """
    rows = load.where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS)
    if current is not None:
        rows = current.select(*ORDER_COLUMNS).unionByName(rows)
    order = [F.col("_ingested_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ORDER_COLUMNS if c != "_ingested_at"]
    return latest_per_key(rows, ["order_id"], order)


def email_variants(raw_customers: DataFrame) -> DataFrame:
    """E-mail addresses that differ only in case or surrounding spaces.

    Exact-match deduplication keeps such customers apart; this lists each
    normalised address with its stored spellings and the customers behind
    them, so they can be reviewed.  Spellings are one aggregate per address.
    """
    rows = raw_customers.where(F.col("email").isNotNull()).select(
        F.lower(F.trim("email")).alias("normalized_email"), "email", "customer_id")
    grouped = aggregate_with_distinct(rows, ["normalized_email"],
                                      [F.count(F.lit(1)).alias("row_count")],
                                      {"spellings": "email", "customers": "customer_id"})
    return (grouped.where(F.col("spellings") > 1)
                   .select("normalized_email", "spellings", "customers", "row_count"))


def product_price_changes(raw_products: DataFrame) -> DataFrame:
    """Products re-exported with another price: loads, first and last price.

    Like the order corrections audit, the first load's lowest price and the
    last load's highest price (NULL lowest) come from one partial aggregate.
    """
    rows = raw_products.where(F.col("product_id").isNotNull())
    first = F.min(F.struct("_ingested_at", F.col("price").isNotNull().alias("h"), "price"))
    last = F.max(F.struct("_ingested_at", F.col("price").isNotNull().alias("h"), "price"))
    grouped = aggregate_with_distinct(
        rows, ["product_id"],
        [F.max(F.col("price").isNull()).cast("int").alias("__null_price"),
         first.alias("__first"), last.alias("__last")],
        {"__prices": "price", "loads": "_ingested_at"})
    return (grouped.where(F.col("__prices") + F.col("__null_price") >= 2)
            .select("product_id", "loads", F.col("__first.price").alias("first_price"),
                    F.col("__last.price").alias("last_price")))


def late_revenue_share(orders: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Per month of order date: staged revenue, the part loaded late, its share.

    A row is late when it loaded more than ``max_lag_days`` days after its
    order date; such rows change summaries already published.
    """
    lag = F.datediff(F.to_date("_ingested_at"), F.col("order_date"))
    late = lag > max_lag_days
    total = F.sum("final_amount")
    late_sum = F.sum(F.when(late, F.col("final_amount")))
    return orders.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        total.alias("revenue"),
        F.coalesce(late_sum, F.lit(0).cast("decimal(35,6)")).alias("late_revenue"),
        F.count_if(late).alias("late_rows"),
        F.when(total != 0, F.coalesce(late_sum, F.lit(0)).cast("double") / total.cast("double"))
         .alias("late_share"))
