"""Helpers to turn column names and sort specs into sort-order Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_spec(c) -> Column:
    """A string means ascending, NULL first (Spark's default); a Column is
    used as given (``F.col('x').desc_nulls_first()`` and the like)."""
    if isinstance(c, str):
        return F.col(c).asc_nulls_first()
    return c


def sort_specs(cols) -> list[Column]:
    return [sort_spec(c) for c in cols]
