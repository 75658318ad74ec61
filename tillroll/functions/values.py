"""Distinct column values, as rows or rendered as one list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, NULL included, unordered."""
    return df.select(column).distinct()


def column_value_list(values: DataFrame, column: str, null_text: str = "None") -> DataFrame:
    """One row: the distinct values joined by ``', '`` in code-point order.

    A NULL value is written as ``null_text`` and placed first.  The list has
    one entry per distinct value, so its size is that of the result itself.
    """
    distinct = values.select(column).distinct()
    return distinct.agg(
        F.array_join(
            F.concat(
                F.when(F.max(F.col(column).isNull()), F.array(F.lit(null_text)))
                 .otherwise(F.array().cast("array<string>")),
                F.sort_array(F.collect_list(F.col(column)))),
            ", ").alias("value_list"),
        F.count(F.lit(1)).alias("value_count"))
