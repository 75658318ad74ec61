"""Publish marts as catalog tables that other sessions read by name.

Every build goes to a folder of its own, and the catalog is pointed there once the
build is complete.  So readers find a whole table at any time, and a build that
fails changes nothing.  Earlier builds stay in their folders until they are cleared
away by whoever owns the warehouse.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.quality_report import quality_report
from tillroll.plans.refresh import MART_LAYOUT, default_run_ts, mart_frames, stage
from tillroll.session import release_scratch, scratch_mark
from tillroll.sources.tables import RawTables, publish_table


def write_build(df: DataFrame, name: str, root: str, sort_by=()) -> str:
    """Write ``df`` to a new folder for the catalog table ``name``; returns the folder."""
    path = f"{root.rstrip('/')}/{name.replace('.', '/')}/build={uuid.uuid4().hex[:12]}"
    (df.sortWithinPartitions(*sort_by) if sort_by else df).write.parquet(path)
    return path


def switch_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog table ``name`` (``namespace.table``) read the build at ``path``."""
    schema = spark.read.parquet(path).schema
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name) and spark.table(name).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:  # a new table, or one with other columns
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, source="parquet", schema=schema)
    spark.catalog.refreshTable(name)


def publish_catalog_table(df: DataFrame, name: str, root: str, sort_by=()) -> None:
    """Make ``df`` the content of the catalog table ``name`` (``namespace.table``).

    The namespace is created if absent, and an existing table is replaced in full.
    """
    switch_table(df.sparkSession, name, write_build(df, name, root, sort_by))


def publish_marts(spark: SparkSession, raw: RawTables, root: str, run_ts: datetime | None = None,
                  namespace: str = "marts") -> list[str]:
    """Build all marts and publish each as a table of ``namespace``; returns their names."""
    builders = mart_frames(stage(raw), run_ts or default_run_ts(spark))
    names = []
    mark = scratch_mark()
    for mart, build in builders.items():
        names.append(f"{namespace}.{mart}")
        publish_catalog_table(build(), names[-1], root, MART_LAYOUT[mart][1])
    release_scratch(spark, mark)
    return names


def publish_checked_marts(spark: SparkSession, raw: RawTables, root: str, run_ts: datetime | None = None,
                          namespace: str = "checked_marts") -> DataFrame:
    """Build all marts, and publish those that pass the quality checks declared for them.

    A mart with a failed check is held back: its build stays in its folder, and
    readers keep the version published before.  The check results are written to
    ``root/check_results``.  Returns, per mart, its ``failed_checks``, whether it was
    ``published``, and the ``row_count`` and ``last_updated`` that readers now find.
    """
    run_ts = run_ts or default_run_ts(spark)
    staged = stage(raw)
    mark = scratch_mark()
    builds = {mart: write_build(build(), f"{namespace}.{mart}", root, MART_LAYOUT[mart][1])
              for mart, build in mart_frames(staged, run_ts).items()}
    release_scratch(spark, mark)
    tables = {"raw_customers": raw.customers, "raw_products": raw.products, "raw_orders": raw.orders,
              "stg_customers": staged.customers, "stg_products": staged.products, "stg_orders": staged.orders,
              **{mart: spark.read.parquet(path) for mart, path in builds.items()}}
    # The filter on the table name leaves only the marts' checks in the plan.
    report = quality_report(spark, tables, run_ts.date()).where(F.col("table_name").isin(list(builds)))
    failures = publish_table(report, f"{root.rstrip('/')}/check_results").where(~F.col("passed")).collect()
    state = []
    for mart, path in builds.items():
        name = f"{namespace}.{mart}"
        failed = sorted(f"{r.column_name}.{r.check_name}" for r in failures if r.table_name == mart)
        if not failed:
            switch_table(spark, name, path)
        found = (0, None)
        if spark.catalog.tableExists(name):
            found = spark.table(name).agg(F.count("*"), F.max("last_updated")).first()
        state.append((mart, failed, not failed, *found))
    return spark.createDataFrame(state, "table_name string, failed_checks array<string>, published boolean, "
                                        "row_count bigint, last_updated timestamp_ntz")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """``table_name``, ``column_name``, ``data_type`` and ``row_count`` of catalog tables."""
    out = None
    for name in names:
        table = spark.table(name)
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
                            for f in table.schema.fields])
        rows = table.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.inline(columns), "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out
