"""Gold marts: customer dimension, sales fact, daily and per-product summaries.

Each function takes staged DataFrames and the run clock and returns the mart
as a lazy DataFrame; ``tillroll.plans.refresh`` writes them.  Aggregations run
before joins wherever that is equivalent, so the hot wholesale customer and
the best-selling products are combined map-side instead of being shuffled
row by row into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import (customer_segment, day_of_week, days_since, mean,
                                            run_timestamp)
from tillroll.operators.aggregate import aggregate_with_distinct
from tillroll.operators.sequence import with_row_number

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "email", "city", "state", "total_orders",
    "lifetime_value", "avg_order_value", "last_order_date", "first_order_date",
    "days_since_last_order", "customer_segment", "created_at", "last_updated"]
FACT_SALES_COLUMNS = [
    "sales_key", "sales_id", "customer_id", "order_date", "sale_amount", "quantity",
    "product_name", "category", "price", "gross_margin", "sales_year", "sales_month",
    "sales_quarter", "sales_dayofweek", "last_updated"]
DAILY_SUMMARY_COLUMNS = [
    "sales_date", "total_transactions", "unique_customers", "total_revenue",
    "avg_transaction_value", "min_order_value", "max_order_value", "total_quantity_sold",
    "last_updated"]
PRODUCT_PERFORMANCE_COLUMNS = [
    "product_id", "product_name", "category", "total_orders", "unique_customers",
    "total_quantity_sold", "total_revenue", "avg_order_value", "last_updated"]


def customer_order_measures(orders: DataFrame) -> DataFrame:
    """Per customer_id: distinct orders, lifetime value, mean, first and last day."""
    return orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("final_amount").alias("lifetime_value"),
        mean("final_amount").alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"))


def dim_rows(customers: DataFrame, orders: DataFrame, run_ts: datetime) -> DataFrame:
    """The customer dimension without its sequential key.

    Orders are aggregated per customer first and then left-joined, which is
    the same as join-then-group because staged customers have distinct
    e-mails (each is its own group).  Reports that do not need the key read
    this, so they skip the global numbering.
    """
    measures = customer_order_measures(orders)
    c = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                         "email", "city", "state", "created_at")
    joined = c.join(measures, "customer_id", "left")
    total = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    dim = joined.select(
        "customer_id", "customer_name", "email", "city", "state",
        total.alias("total_orders"), "lifetime_value", "avg_order_value", "last_order_date",
        "first_order_date", days_since("last_order_date", run_ts).alias("days_since_last_order"),
        customer_segment(total).alias("customer_segment"), "created_at",
        run_timestamp(run_ts).alias("last_updated"))
    return dim


def gold_dim_customers(customers: DataFrame, orders: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per staged customer with order measures, segment and a key.

    ``customer_key`` numbers rows 1..N by customer id, then e-mail, NULL last.
    """
    keyed = with_row_number(
        dim_rows(customers, orders, run_ts),
        [F.col("customer_id").asc_nulls_last(), F.col("email").asc_nulls_last()],
        "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def _sold_rows(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Staged orders with product attributes, before anything is derived from them.

    A left join to staged products: a repeated product id multiplies rows.
    The join strategy is left to the planner: the product side is broadcast
    only when its measured size is under the broadcast threshold, otherwise a
    sort-merge join runs and AQE splits the partitions of the hot products.
    """
    p = products.select("product_id", "product_name", "category", "price", "gross_margin")
    joined = orders.join(p, "product_id", "left")
    return joined.select(
        F.col("order_id").alias("sales_id"), "customer_id", "order_date",
        F.col("final_amount").alias("sale_amount"), "quantity", "product_name", "category",
        "price", "gross_margin")


def _with_calendar(sold: DataFrame, run_ts: datetime) -> DataFrame:
    return sold.select(
        "*", F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"),
        F.quarter("order_date").alias("sales_quarter"),
        day_of_week("order_date").alias("sales_dayofweek"),
        run_timestamp(run_ts).alias("last_updated"))


def fact_rows(orders: DataFrame, products: DataFrame, run_ts: datetime) -> DataFrame:
    """The sales fact without its sequential key."""
    return _with_calendar(_sold_rows(orders, products), run_ts)


def gold_fact_sales(orders: DataFrame, products: DataFrame, run_ts: datetime) -> DataFrame:
    """Staged orders with product attributes, calendar parts and a key.

    ``sales_key`` numbers rows 1..N over all columns ascending, NULL first.
    """
    sold = _sold_rows(orders, products)
    # The calendar parts follow from the date, so they are not sorted and stored with it.
    return _with_calendar(with_row_number(sold, sold.columns, "sales_key"), run_ts).select(*FACT_SALES_COLUMNS)


def daily_measures(orders: DataFrame) -> DataFrame:
    """The summary measures per order_date, without the run clock."""
    measures = aggregate_with_distinct(
        orders.withColumnRenamed("order_date", "sales_date"), ["sales_date"],
        [F.sum("final_amount").alias("total_revenue"),
         mean("final_amount").alias("avg_transaction_value"),
         F.min("final_amount").alias("min_order_value"),
         F.max("final_amount").alias("max_order_value"),
         F.sum("quantity").alias("total_quantity_sold")],
        {"total_transactions": "order_id", "unique_customers": "customer_id"})
    return measures.select("sales_date", "total_transactions", "unique_customers",
                           "total_revenue", "avg_transaction_value", "min_order_value",
                           "max_order_value", "total_quantity_sold")


def gold_summary_daily_sales(orders: DataFrame, run_ts: datetime,
                             ordered: bool = True) -> DataFrame:
    """What was sold each day, newest day first.  Days without sales are absent.

    ``ordered=False`` skips the final global sort (a sampling pass and a range
    shuffle) where the order is not kept anyway: when the mart is stored, or
    read by another aggregate.
    """
    summary = daily_measures(orders).withColumn("last_updated", run_timestamp(run_ts))
    return summary.orderBy(F.col("sales_date").desc()) if ordered else summary


def gold_product_performance(products: DataFrame, orders: DataFrame,
                             run_ts: datetime) -> DataFrame:
    """Per staged product row: orders, buyers, units, revenue and mean value.

    Orders are aggregated per product first, so a best-seller is combined
    map-side; unsold products keep counts of 0 and NULL sums.
    """
    measures = aggregate_with_distinct(
        orders, ["product_id"],
        [F.sum("quantity").alias("total_quantity_sold"),
         F.sum("final_amount").alias("total_revenue"),
         mean("final_amount").alias("avg_order_value")],
        {"total_orders": "order_id", "unique_customers": "customer_id"})
    p = products.select("product_id", "product_name", "category")
    joined = p.join(measures, "product_id", "left")
    return joined.select(
        "product_id", "product_name", "category",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        "total_quantity_sold", "total_revenue", "avg_order_value",
        run_timestamp(run_ts).alias("last_updated"))
