"""Data-quality checks.  Each returns the violating rows; no rows means pass.

Row checks are filters (pushed into the Parquet scan where possible); key
checks aggregate with map-side combining, so a value repeated on a third of
all rows is counted, never gathered.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import SEGMENT_LABELS, as_of_literal


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """One row per non-NULL value found on two or more rows, with its count."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``.

    An anti-join keeps each child row once however often the parent key occurs.
    The keys are not de-duplicated first: that would fix the join's partitions,
    and a hot child key could no longer be split.
    """
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("__parent_key"))
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows outside the inclusive bounds; NULL passes."""
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return df.where(cond)


def accepted_values(df: DataFrame, column: str, values, count_name: str = "row_count") -> DataFrame:
    """One row per non-NULL value outside ``values``, with its count."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def no_nulls_in_key_columns(df: DataFrame, key_columns) -> DataFrame:
    """Rows with a NULL in any key column; an empty key list gives no rows."""
    tests: list[Column] = [F.col(k).isNull() for k in key_columns]
    return df.where(reduce(or_, tests, F.lit(False)))


def negative_sales(fact: DataFrame, column: str = "sale_amount") -> DataFrame:
    """Fact rows whose sale amount is below 0; zero and NULL pass."""
    return fact.where(F.col(column) < 0)


def invalid_segments(dim: DataFrame, column: str = "customer_segment",
                     labels=tuple(SEGMENT_LABELS)) -> DataFrame:
    """Dimension rows whose segment is not NULL and not one of ``labels``."""
    c = F.col(column)
    return dim.where(c.isNotNull() & ~c.isin(list(labels)))


def stale_rows(df: DataFrame, column: str, as_of: date, days: int = 2) -> DataFrame:
    """Rows whose date is before ``as_of`` minus ``days``."""
    return df.where(F.col(column) < F.date_sub(as_of_literal(as_of), days))


def freshness(df: DataFrame, column: str, as_of: date, days: int = 2) -> DataFrame:
    """One row: the newest date, how many days behind ``as_of`` it is, and
    whether it is within ``days`` (an empty table is not fresh)."""
    as_of_c = as_of_literal(as_of)
    newest = F.max(F.col(column))
    return df.agg(
        newest.alias("newest_sales_date"),
        F.datediff(as_of_c, newest).cast("int").alias("days_behind"),
        F.coalesce(newest >= F.date_sub(as_of_c, days), F.lit(False)).alias("fresh"))
