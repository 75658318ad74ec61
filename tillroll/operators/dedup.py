"""Keep one row per key: the first in a given order.

Expressed as ``row_number() OVER (PARTITION BY key ORDER BY ...) = 1``.  Spark
plans this filter with a partial ``WindowGroupLimit`` before the shuffle, so
each map task keeps at most one row per key and a hot key (all NULL e-mails,
or one address shared by a third of the rows) is cut down map-side instead of
arriving whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import sort_specs


def latest_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """Rows ranked first per ``keys`` under ``order_by``; the rank is dropped.

    NULL keys form one group, as in SQL's PARTITION BY.
    """
    w = Window.partitionBy(*keys).orderBy(*sort_specs(order_by))
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))
