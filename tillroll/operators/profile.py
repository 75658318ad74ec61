"""Column profiles: rows, NULLs and distinct values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: row_count, null_count, distinct_count.

    All measures come from one aggregation over one scan: a profile touches
    every column, so reading the table once matters more than the row
    copies Spark makes to count each column's distinct values.  Distinct
    counts are exact and compare values by type: text exactly, decimals by
    value.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"__d{i}"))
    wide = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"),
                 F.col(f"__d{i}").alias("distinct_count"))
        for i, c in enumerate(cols)]))
    return wide.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"),
                       stacked).select("table_name", "column_name", "row_count",
                                       "null_count", "distinct_count")
