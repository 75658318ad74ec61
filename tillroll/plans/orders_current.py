"""The current orders table: one row per order id, loads merged in.

The table is stored partitioned by ``order_range = floor(order_id /
range_width)``.  Order ids rise over time, so a daily load touches the newest
ranges plus the few old ranges it corrects; only those partitions are read
(semi-join on the partition column, pruned at planning) and rewritten
(dynamic partition overwrite).  The rest of the table is never shuffled.
Re-applying a load rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.audits import ORDER_COLUMNS, merge_latest_orders
from tillroll.plans.incremental import overwrite_partitions, yearly_loads
from tillroll.schemas import RAW_ORDERS
from tillroll.session import cut_lineage, release_scratch, scratch_mark
from tillroll.sources.files import path_exists

RANGE_WIDTH = 1_000_000
STORE_SCHEMA = T.StructType(RAW_ORDERS.fields + [T.StructField("order_range", T.LongType())])


def _with_range(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("order_range", F.floor(F.col("order_id") / F.lit(width)).cast("bigint"))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current orders, one row per order id."""
    return spark.read.schema(STORE_SCHEMA).parquet(table_path).select(*ORDER_COLUMNS)


def merge_load(spark: SparkSession, load: DataFrame, table_path: str,
               range_width: int = RANGE_WIDTH) -> DataFrame:
    """Merge one load of raw orders into the table at ``table_path``.

    The newest ``_ingested_at`` wins per order id (ties resolved column by
    column, see :func:`merge_latest_orders`); rows without an order id are
    not merged.  Returns the table after the merge.
    """
    rows = _with_range(load.where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS),
                       range_width)
    touched = rows.select("order_range").distinct()
    current = None
    if path_exists(spark, table_path):
        stored = spark.read.schema(STORE_SCHEMA).parquet(table_path)
        current = stored.join(touched, "order_range", "left_semi").select(*ORDER_COLUMNS)
    merged = _with_range(merge_latest_orders(current, rows.select(*ORDER_COLUMNS)), range_width)
    mark = scratch_mark()
    try:
        # Materialised first: the rows kept are read from the partitions replaced.
        ready = cut_lineage(merged.select(*STORE_SCHEMA.fieldNames()), "orders-merge")
        overwrite_partitions(ready, table_path, ["order_range"])
    finally:
        release_scratch(spark, mark)
    return read_current(spark, table_path)


def replay_loads(orders: DataFrame, table_path: str) -> DataFrame:
    """Build the table at the new folder ``table_path`` from loads already made.

    Loads are merged in the order of their load time, a year at a time: the result
    does not depend on how loads are grouped.
    """
    out = orders.limit(0)
    for load in yearly_loads(orders):
        out = merge_load(orders.sparkSession, load, table_path)
    return out
