"""Validate orders as they stream in: clean rows to staging, bad rows to
quarantine with their reasons.

The customer table is static; its de-duplicated keys are joined to each
micro-batch.  Both outputs of a batch are written under ``batch_id=`` with
dynamic partition overwrite, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.audits import ORDER_COLUMNS, order_reasons
from tillroll.plans.incremental import overwrite_partitions
from tillroll.schemas import RAW_ORDERS


def start_quarantine_stream(orders: DataFrame, customers: DataFrame, clean_root: str,
                            quarantine_root: str, checkpoint: str,
                            trigger=None) -> StreamingQuery:
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = order_reasons(batch, customers, check_duplicates=False)
        tagged = tagged.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(tagged.where(F.size("reasons") == 0).drop("reasons"), clean_root,
                           ["batch_id"])
        overwrite_partitions(tagged.where(F.size("reasons") > 0), quarantine_root, ["batch_id"])

    writer = orders.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    schema = T.StructType(RAW_ORDERS.fields + [T.StructField("reasons", T.ArrayType(T.StringType())),
                                                T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(quarantine_root).select(*ORDER_COLUMNS, "reasons")


def read_clean(spark: SparkSession, clean_root: str) -> DataFrame:
    schema = T.StructType(RAW_ORDERS.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(clean_root).select(*ORDER_COLUMNS)
