"""The history of customer master data: each version with the period it was valid.

The snapshot table is stored by ranges of customer ids.  A load is merged by
reading the stored versions of the ranges it touches, finding where an attribute
changes from one row to the next, and writing those ranges anew.  Loads come in
the order of their time; applying one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.incremental import overwrite_partitions
from tillroll.schemas import RAW_CUSTOMERS
from tillroll.session import cut_lineage, release_scratch, scratch_mark
from tillroll.sources.files import path_exists

ATTRIBUTES = ["name", "email", "city", "state", "created_at"]
RANGE_WIDTH = 1_000_000
VERSION = T.StructType([
    T.StructField("customer_id", T.LongType()), *[RAW_CUSTOMERS[a] for a in ATTRIBUTES],
    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())])
STORED = T.StructType([*VERSION.fields, T.StructField("customer_range", T.LongType())])


def customer_versions(rows: DataFrame) -> DataFrame:
    """Versions of customers from rows with the attributes and ``valid_from``, their load time.

    Rows equal in customer and time are copies.  Values are compared as stored, and
    NULL equals NULL.
    """
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    row = F.struct(*ATTRIBUTES)
    starts = (rows.dropDuplicates(["customer_id", "valid_from"])
              .withColumn("before", F.lag(row).over(by_time)).where(~row.eqNullSafe(F.col("before"))))
    return starts.withColumn("valid_to", F.lead("valid_from").over(by_time)).select(*VERSION.fieldNames())


def merge_snapshot(spark: SparkSession, load: DataFrame, table: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add a load of raw customers to the snapshot at ``table`` and return all versions."""
    rows = load.select("customer_id", *ATTRIBUTES, F.col("_ingested_at").alias("valid_from"))
    in_range = F.floor(F.col("customer_id") / range_width).cast("long").alias("customer_range")
    if path_exists(spark, table):
        touched = rows.select(in_range).distinct()
        known = spark.read.schema(STORED).parquet(table).join(touched, "customer_range", "left_semi")
        rows = known.select(*rows.columns).unionByName(rows)
    mark = scratch_mark()
    try:
        # Materialised first: the known versions are read from the ranges replaced.
        ready = cut_lineage(customer_versions(rows).select("*", in_range), "versions")
        overwrite_partitions(ready, table, ["customer_range"])
    finally:
        release_scratch(spark, mark)
    return spark.read.schema(STORED).parquet(table).select(*VERSION.fieldNames())
