"""Global row numbers and ranks without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no PARTITION BY makes Spark move
every row into one task.  Here the same numbers come from a range-partitioned
sort: rows are range-partitioned on the ordering (Spark samples the keys to
pick balanced bounds), sorted inside each partition, and each row's number is
its position in its partition plus the row count of all earlier partitions.
The per-partition counts have one row per partition, so the broadcast
offsets table is bounded by the partition count, not by the data.

The ordering should be total, or rows still tied should be identical, so that
the numbering is the same on every recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import sort_specs
from tillroll.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in 33 bits


def with_row_number(df: DataFrame, order_by, name: str = "row_number",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N over the whole DataFrame in ``order_by`` order.

    ``order_by`` holds column names (ascending, NULL first) or sort Columns.
    A range partition may hold up to 2**33 rows; size
    ``spark.sql.shuffle.partitions`` to the data (see ``sizing_conf``).
    Rows are range-partitioned and sorted once, each tagged with its
    (partition, position), and written to the shared folder; the written
    table is read twice - once for the per-partition counts (only the tag
    column is scanned) and once to emit numbers - so both see exactly the
    same layout even if executors are lost in between.  The counts are one
    row per partition, a bounded result, broadcast as the offsets table.
    """
    specs = sort_specs(order_by)
    # Without an explicit count, AQE may merge adjacent small ranges; merged
    # partitions still follow one another in key order, and the offsets are
    # counted from the written table, so any such layout numbers correctly.
    ranged = (df.repartitionByRange(num_partitions, *specs) if num_partitions
              else df.repartitionByRange(*specs))
    ranged = (ranged.sortWithinPartitions(*specs)
                .withColumn("__pos", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged, "row-number")
    part = F.shiftright("__pos", _LOCAL_BITS)
    counts = dict(ranged.groupBy(part.alias("p")).count().collect())
    offsets, total = [], 0
    for p in sorted(counts):
        offsets.append((p, total))
        total += counts[p]
    spark = df.sparkSession
    # At most one row per range partition: a proven bound for the broadcast.
    table = spark.createDataFrame(offsets, "__part bigint, __offset bigint")
    local = F.col("__pos").bitwiseAND((1 << _LOCAL_BITS) - 1)
    numbered = ranged.withColumn("__part", part).join(F.broadcast(table), "__part")
    return numbered.select(*df.columns,
                           (F.col("__offset") + local + 1).cast("bigint").alias(name))


def with_group_row_number(df: DataFrame, group_by, order_by, name: str = "row_number",
                          num_partitions: int | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY group_by ORDER BY order_by)``, skew-safe.

    A plain window puts each group in one task, so one hot key (a wholesale
    customer with a tenth of all orders) becomes one huge task.  Instead rows
    are numbered globally on ``group_by + order_by`` (range partitions split a
    hot group across tasks) and each group's first number is subtracted.  The
    per-group start comes from a partial aggregate, so the hot group is
    combined map-side before the shuffle.
    """
    group_by = list(group_by)
    specs = [F.col(g).asc_nulls_first() for g in group_by] + sort_specs(order_by)
    numbered = with_row_number(df, specs, "__rn", num_partitions)
    alias = {g: f"__g{i}" for i, g in enumerate(group_by)}
    starts = numbered.groupBy(*[F.col(g).alias(a) for g, a in alias.items()]).agg(
        F.min("__rn").alias("__start"))
    cond = None
    for g, a in alias.items():
        c = F.col(g).eqNullSafe(F.col(a))
        cond = c if cond is None else cond & c
    joined = numbered.join(starts, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("__rn") - F.col("__start") + 1).cast("int").alias(name))


def with_rank(df: DataFrame, order_by: list[str], tie_break: list[str],
              descending: bool | list[bool] = False, name: str = "rank",
              num_partitions: int | None = None) -> DataFrame:
    """``rank() OVER (ORDER BY order_by)`` over the whole DataFrame, distributed.

    ``order_by`` names the ranked columns (``descending`` per column, Spark's
    default NULL placement).  ``tie_break`` columns make the ordering total so
    that range partitions can split long runs of tied values; rows tied on
    ``order_by`` then share the smallest row number of their run, which is
    exactly ``1 + the number of rows strictly before them``.
    """
    order_by = list(order_by)
    if isinstance(descending, bool):
        descending = [descending] * len(order_by)
    specs = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(order_by, descending)]
    numbered = with_row_number(df, specs + sort_specs(tie_break), "__rn", num_partitions)
    alias = {c: f"__k{i}" for i, c in enumerate(order_by)}
    firsts = numbered.groupBy(*[F.col(c).alias(a) for c, a in alias.items()]).agg(
        F.min("__rn").alias("__first"))
    cond = None
    for c, a in alias.items():
        eq = F.col(c).eqNullSafe(F.col(a))
        cond = eq if cond is None else cond & eq
    joined = numbered.join(firsts, cond, "inner")
    return joined.select(*df.columns,
                         F.col("__first").alias(name))
