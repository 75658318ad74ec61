"""Calendar helpers: the date spine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The project's reporting period: first day, and the exclusive end day.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2026, 4, 26)


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One ``date_day`` per day from ``start`` included to ``end`` excluded.

    Empty when ``end`` is on or before ``start``.  Generated with
    ``spark.range`` so the rows are produced in parallel, never on the driver.
    """
    days = max((end - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
