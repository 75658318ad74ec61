"""Row filters shared by the models."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, cols) -> DataFrame:
    """Rows where every column in ``cols`` is not NULL.

    Written as ``IS NOT NULL`` tests (not ``dropna``, which also drops NaN),
    so the filter is pushed into the Parquet scan.
    """
    return df.where(reduce(and_, [F.col(c).isNotNull() for c in cols], F.lit(True)))
