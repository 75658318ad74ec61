"""Top-k rows per group.

``row_number() <= k`` over a per-group window; Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so at most k rows per group leave
each map task and a hot group never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import sort_specs


def top_k_per_group(df: DataFrame, group_by, order_by, k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``rank_name``."""
    w = Window.partitionBy(*group_by).orderBy(*sort_specs(order_by))
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))


def top_k(df: DataFrame, order_by, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy().limit(k)`` plans a TakeOrderedAndProject: each task keeps its
    own top k and only k rows per task reach the final merge.
    """
    specs = sort_specs(order_by)
    head = df.orderBy(*specs).limit(k)
    w = Window.orderBy(*specs)
    # The window runs over at most k rows.
    return head.withColumn(rank_name, F.row_number().over(w))
