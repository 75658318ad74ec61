"""Grouped aggregates with several exact distinct counts.

Spark answers ``count(DISTINCT a), count(DISTINCT b), sum(x)`` in one
aggregate by expanding every row once per distinct column and once more for
the plain aggregates, then shuffling all the copies.  Here each distinct
count is its own aggregate over the (keys, column) pairs - de-duplicated
map-side, so only distinct pairs are shuffled - and the plain aggregates run
once.  The per-group results are joined on the keys; they have one row per
group, so the planner broadcasts them when the group count is small.
With a columnar source each branch reads only its own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_distinct(df: DataFrame, keys: list, aggs: list[Column],
                            distinct_counts: dict[str, str]) -> DataFrame:
    """``df.groupBy(keys).agg(*aggs, count_distinct(col) AS name ...)``.

    ``keys`` are column names or aliased Columns; NULL keys form one group,
    and a group whose column is NULL on every row counts 0.
    """
    names, derived = [], {}
    for k in keys:
        if isinstance(k, str):
            names.append(k)
        else:
            name = df.select(k).columns[0]
            names.append(name)
            derived[name] = k
    base = df.withColumns(derived) if derived else df
    out = base.groupBy(*names).agg(*aggs) if aggs else base.select(*names).distinct()
    for name, column in distinct_counts.items():
        counts = (base.select(*names, column).distinct()
                      .groupBy(*names).agg(F.count(column).alias(name)))
        renamed = counts.select(*[F.col(n).alias(f"__k{i}") for i, n in enumerate(names)], name)
        cond = None
        for i, n in enumerate(names):
            eq = out[n].eqNullSafe(renamed[f"__k{i}"])
            cond = eq if cond is None else cond & eq
        out = out.join(renamed, cond, "left").select(
            *[out[c] for c in out.columns],
            F.coalesce(renamed[name], F.lit(0)).cast("bigint").alias(name))
    return out
