"""Compare two builds of the marts row by row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.plans import marts
from tillroll.plans.refresh import Staged
from tillroll.session import cut_lineage, release_scratch, scratch_mark
from tillroll.sources.tables import publish_table


def unkeyed_marts(staged: Staged, run_ts: datetime) -> dict[str, DataFrame]:
    """Every mart without the sequential key that each build numbers anew."""
    return {
        "gold_dim_customers": marts.dim_rows(staged.customers, staged.orders, run_ts),
        "gold_fact_sales": marts.fact_rows(staged.orders, staged.products, run_ts),
        "gold_summary_daily_sales": marts.gold_summary_daily_sales(staged.orders, run_ts, ordered=False),
        "gold_product_performance": marts.gold_product_performance(staged.products, staged.orders, run_ts),
    }


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row with ``__old`` and ``__new``, how often either side holds it.

    Both sides are counted in one aggregate over all columns.  So repeated rows meet
    before the shuffle, NULL equals NULL, and no join is needed.
    """
    def tagged(df: DataFrame, is_new: int) -> DataFrame:
        return df.withColumn("__is_new", F.lit(is_new))

    rows = tagged(old, 0).unionByName(tagged(new.select(*old.columns), 1))
    return rows.groupBy(*old.columns).agg(F.sum(1 - F.col("__is_new")).alias("__old"),
                                          F.sum("__is_new").alias("__new"))


def compare_builds(old: dict[str, DataFrame], new: dict[str, DataFrame], root: str) -> DataFrame:
    """Rows ``kept``, ``removed`` and ``added`` for each table of ``old`` and ``new``.

    The removed and added rows are written to ``root``, one table for each name, with
    the number of copies of either kind.  A changed row is one removed and one added.
    """
    spark = next(iter(old.values())).sparkSession
    kept = F.least("__old", "__new")
    kinds = ("kept", "removed", "added")
    rows = []
    for name, before in old.items():
        mark = scratch_mark()
        totals = Observation()
        counted = row_changes(before, new[name]).select(
            *before.columns, kept.alias("kept"), (F.col("__old") - kept).alias("removed"),
            (F.col("__new") - kept).alias("added")).observe(
                totals, *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in kinds])
        # Counted on their way to the table of changes, so rows that both sides hold are never written.
        changes = cut_lineage(counted.where("removed > 0 OR added > 0").drop("kept"), "build-diff")
        publish_table(changes, f"{root}/{name}")
        rows.append((name, *[totals.get[c] for c in kinds]))
        release_scratch(spark, mark)
    return spark.createDataFrame(rows, "table_name string, kept bigint, removed bigint, added bigint")
