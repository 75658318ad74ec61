"""Named table scans and table sinks.

Raw tables are read as Parquet and conformed to their declared schema, so a
model sees the same types whatever wrote the files.  Casting is a projection
over the scan: filters and column pruning still reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import RAW_TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types.

    A column the input lacks becomes a typed NULL.  The raw customer key may
    arrive as ``id`` instead of ``customer_id``; either is accepted.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        name = field.name
        if name not in present and name == "customer_id" and "id" in present \
                and "customer_id" not in present:
            src = F.col("id")
        elif name in present:
            src = F.col(name)
        else:
            src = F.lit(None)
        if name in present and df.schema[name].dataType == field.dataType:
            cols.append(src.alias(name))
        else:
            cols.append(src.cast(field.dataType).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``root``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = schema or RAW_TABLES.get(name)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class RawTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def read_raw(spark: SparkSession, root: str) -> RawTables:
    """The three raw retail tables of a source folder."""
    return RawTables(
        customers=read_table(spark, root, "raw_customers"),
        products=read_table(spark, root, "raw_products"),
        orders=read_table(spark, root, "raw_orders"),
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view (staging and intermediate models)."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                  sort_by: Iterable[str] = (), name: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` in full and return it re-read.

    ``sort_by`` orders rows inside each written file so that Parquet min/max
    statistics let later scans skip row groups on those columns (the lookup
    columns a warehouse would index).  With ``name``, the table is also
    registered in the session catalog at that explicit location.
    """
    partition_by = list(partition_by)
    sort_by = list(sort_by)
    out = df
    if sort_by:
        out = out.sortWithinPartitions(*(partition_by + sort_by))
    # A full rebuild replaces every partition, not only those rewritten.
    writer = (out.write.mode("overwrite").format("parquet")
                 .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    table = spark.read.schema(df.schema).parquet(path)
    if name:
        table.createOrReplaceTempView(name)
    # Re-read columns come back partition columns last; keep the model's order.
    return table.select(*df.columns)
