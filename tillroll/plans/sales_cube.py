"""Sales by period, category and state with every subtotal, distinct counts included.

Distinct buyers cannot be added up over subtotals.  But buyers found in the same
set of cells count alike at every level, so they are counted per set first; only
those sets, not the fact, are then dealt to all levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

CELL = ["sales_year", "sales_month", "category", "state"]
PERIODS = ([], ["sales_year"], ["sales_year", "sales_month"])
LEVELS = [[*period, *category, *state] for period in PERIODS for category in ([], ["category"])
          for state in ([], ["state"])]


def _level_keys(cell) -> list:
    """The key of a cell at each level: its name and the level's own columns."""
    return [F.struct(F.lit("+".join(level) or "total").alias("level"), *[
        (cell[c] if c in level else F.lit(None).cast("int" if c.startswith("sales") else "string")).alias(c)
        for c in CELL]) for level in LEVELS]


def _distinct(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Distinct values of ``value`` at every level."""
    sets = (rows.where(F.col(value).isNotNull()).groupBy(value)
                .agg(F.array_sort(F.collect_set(F.struct(*CELL))).alias("cells"))
                .groupBy("cells").agg(F.count("*").alias("n")))
    keys = F.array_distinct(F.flatten(F.transform("cells", lambda cell: F.array(*_level_keys(cell)))))
    return sets.select(F.explode(keys).alias("key"), "n").groupBy("key").agg(F.sum("n").alias(name))


def sales_cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per level and combination of its columns' values.

    ``fact`` is joined to ``customers`` for the state: a repeated customer id
    multiplies rows, an unknown one has no state.  ``level`` tells a NULL value
    from a subtotal.
    """
    rows = fact.join(customers.select("customer_id", "state"), "customer_id", "left")
    # One scan: the measures of each order and customer per cell.  Rows are dealt out by
    # order, as the join would leave all those of a busy customer in one task.
    cells = cut_lineage(rows.repartition("sales_id").groupBy(*CELL, "sales_id", "customer_id").agg(
        F.sum("sale_amount").alias("revenue"), F.sum("quantity").alias("units")), "cube-cells")
    sums = (cells.groupBy(*CELL).agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
            .select(F.explode(F.array(*_level_keys({c: F.col(c) for c in CELL}))).alias("key"), "revenue", "units")
            .groupBy("key").agg(F.sum("revenue").cast("decimal(38,6)").alias("revenue"), F.sum("units").alias("units")))
    out = (sums.join(_distinct(cells, "sales_id", "orders"), "key", "left")
               .join(_distinct(cells, "customer_id", "customers"), "key", "left"))
    return out.select("key.*", F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("customers", F.lit(0)).alias("customers"), "revenue", "units")
