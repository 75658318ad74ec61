"""Keep the daily summary current by upserting only the days a load touches.

A load of raw orders is staged and stored under ``order_month=/load_id=``
partitions of a staged-orders table.  Every order date the load touches is
then recomputed from all staged rows of that date (partition pruning reads
only the touched months).  The summary is stored by month: the new rows of a
touched month are its recomputed days plus its untouched days as they were,
materialised first and then written over that month's partition (dynamic
partition overwrite).  Late rows therefore reopen old dates, untouched days
keep their stamp, and re-running the same load rewrites the same partitions
with the same rows, so it changes nothing.  Month partitions keep the file
count at one per month rather than one per day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import run_timestamp
from tillroll.plans.marts import DAILY_SUMMARY_COLUMNS, daily_measures
from tillroll.plans.staging import stage_orders
from tillroll.session import cut_lineage, release_scratch, scratch_mark
from tillroll.sources.files import path_exists

STAGED_STORE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DecimalType(5, 4)),
    T.StructField("final_amount", T.DecimalType(25, 6)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("_ingested_at", T.TimestampNTZType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_month", T.StringType()),
    T.StructField("load_id", T.StringType()),
])

SUMMARY_STORE_SCHEMA = T.StructType([
    T.StructField("total_transactions", T.LongType()),
    T.StructField("unique_customers", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(35, 6)),
    T.StructField("avg_transaction_value", T.DoubleType()),
    T.StructField("min_order_value", T.DecimalType(25, 6)),
    T.StructField("max_order_value", T.DecimalType(25, 6)),
    T.StructField("total_quantity_sold", T.LongType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("sales_date", T.DateType()),
    T.StructField("sales_month", T.StringType()),
])


def month_key(c):
    return F.date_format(c, "yyyy-MM")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds (idempotent re-runs)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def store_staged(staged: DataFrame, staged_root: str, load_id: str) -> None:
    """Write a load's staged rows under ``order_month=/load_id=`` (idempotent per load)."""
    out = staged.withColumns({"order_month": month_key(F.col("order_date")),
                              "load_id": F.lit(load_id)})
    overwrite_partitions(out.select(*STAGED_STORE_SCHEMA.fieldNames()), staged_root,
                         ["order_month", "load_id"])


def read_staged(spark: SparkSession, staged_root: str) -> DataFrame:
    return spark.read.schema(STAGED_STORE_SCHEMA).parquet(staged_root)


def read_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """The stored summary, newest day first, columns in mart order."""
    return (spark.read.schema(SUMMARY_STORE_SCHEMA).parquet(summary_root)
                 .select(*DAILY_SUMMARY_COLUMNS).orderBy(F.col("sales_date").desc()))


def _stored_summary(spark: SparkSession, summary_root: str) -> DataFrame | None:
    if not path_exists(spark, summary_root):
        return None
    return spark.read.schema(SUMMARY_STORE_SCHEMA).parquet(summary_root)


def recompute_dates(spark: SparkSession, touched: DataFrame, staged_root: str,
                    summary_root: str, run_ts: datetime) -> None:
    """Recompute the summary rows of the ``touched`` order dates and upsert them."""
    dates = touched.select("order_date").distinct()
    months = [r[0] for r in dates.select(month_key(F.col("order_date"))).distinct().collect()]
    if not months:
        return
    rows = (read_staged(spark, staged_root).where(F.col("order_month").isin(months))
            .join(dates, "order_date", "left_semi"))
    fresh = (daily_measures(rows).withColumn("last_updated", run_timestamp(run_ts))
             .withColumn("sales_month", month_key(F.col("sales_date"))))
    old = _stored_summary(spark, summary_root)
    if old is not None:
        kept = (old.where(F.col("sales_month").isin(months))
                   .join(dates.withColumnRenamed("order_date", "sales_date"), "sales_date",
                         "left_anti"))
        fresh = fresh.select(*SUMMARY_STORE_SCHEMA.fieldNames()).unionByName(
            kept.select(*SUMMARY_STORE_SCHEMA.fieldNames()))
    # One row per day of the touched months: materialised before the overwrite,
    # because the rows kept are read from the partitions being replaced.
    mark = scratch_mark()
    try:
        ready = cut_lineage(fresh.select(*SUMMARY_STORE_SCHEMA.fieldNames()), "summary-upsert")
        overwrite_partitions(ready.coalesce(1), summary_root, ["sales_month"])
    finally:
        release_scratch(spark, mark)


def load_fingerprint(raw_load: DataFrame) -> str:
    """A name for a load that depends on its rows, not on their order."""
    rows, total = raw_load.agg(
        F.count("*"), F.sum(F.xxhash64(*raw_load.columns).cast("decimal(20,0)"))).first()
    return f"{rows}-{int(total or 0) % 2**64:016x}"


def upsert_daily_summary(spark: SparkSession, raw_load: DataFrame, staged_root: str,
                         summary_root: str, run_ts: datetime,
                         load_id: str | None = None) -> DataFrame:
    """Apply one load of raw orders; return the stored summary.

    ``load_id`` names the load, by default after its rows: the same load applied
    again replaces itself, and another load at the same clock adds to it.
    """
    load_id = load_id or load_fingerprint(raw_load)
    staged = stage_orders(raw_load)
    store_staged(staged, staged_root, load_id)
    touched = read_staged(spark, staged_root).where(F.col("load_id") == load_id)
    recompute_dates(spark, touched, staged_root, summary_root, run_ts)
    return read_summary(spark, summary_root)


def yearly_loads(rows: DataFrame):
    """Raw rows as loads in the order of their load time, a year at a time."""
    year = F.year("_ingested_at")
    for row in rows.select(year.alias("year")).distinct().orderBy("year").collect():
        yield rows.where(year == row.year)
