"""The daily refresh: stage the raw tables and rebuild the marts.

One run clock is fixed for the whole run.  Each mart is computed into a
staging table in the shared folder first and only then copied over its
published location, so a failing mart stops the run before it touches its
table, and marts published earlier in the run stay as written.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import marts, staging
from tillroll.session import cut_lineage, release_scratch, scratch_mark, sorted_read, warehouse_dir
from tillroll.sources.tables import RawTables, publish_table, publish_view, read_raw

# Tags a mart carries; a refresh may select one tag.
MART_TAGS = {
    "gold_dim_customers": ("gold", "daily"),
    "gold_fact_sales": ("gold", "daily"),
    "gold_summary_daily_sales": ("gold", "summary"),
    "gold_product_performance": ("gold",),
}

# Physical layout of each published mart: partition columns, then the lookup
# columns files are sorted by so Parquet statistics can skip row groups.
MART_LAYOUT = {
    "gold_dim_customers": ((), ("customer_id", "customer_segment")),
    "gold_fact_sales": (("sales_year",), ("order_date", "customer_id", "category")),
    "gold_summary_daily_sales": ((), ("sales_date",)),
    "gold_product_performance": ((), ("product_id",)),
}


@dataclass(frozen=True)
class Staged:
    customers: DataFrame
    orders: DataFrame
    products: DataFrame


def stage(raw: RawTables, publish: bool = False) -> Staged:
    """The three staged models; with ``publish``, also as session views."""
    s = Staged(customers=staging.stage_customers(raw.customers),
               orders=staging.stage_orders(raw.orders),
               products=staging.stage_products(raw.products))
    if publish:
        publish_view(s.customers, "stg_customers")
        publish_view(s.orders, "stg_orders")
        publish_view(s.products, "stg_products")
    return s


def default_run_ts(spark: SparkSession) -> datetime:
    """The run clock when none is given: ``tillroll.run_ts`` (ISO text), else now.

    It never comes from the data, or a feed that has stopped would look fresh.
    """
    conf = spark.conf.get("tillroll.run_ts", None)
    return datetime.fromisoformat(conf) if conf else datetime.now().replace(microsecond=0)


def mart_frames(staged: Staged, run_ts: datetime) -> dict:
    """Lazy builders of every mart for one run clock."""
    return {
        "gold_dim_customers": lambda: marts.gold_dim_customers(
            staged.customers, staged.orders, run_ts),
        "gold_fact_sales": lambda: marts.gold_fact_sales(staged.orders, staged.products, run_ts),
        "gold_summary_daily_sales": lambda: marts.gold_summary_daily_sales(
            staged.orders, run_ts, ordered=False),
        "gold_product_performance": lambda: marts.gold_product_performance(
            staged.products, staged.orders, run_ts),
    }


def source_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the marts built from one source folder."""
    digest = hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_dir(spark)}/marts-{digest}"


# Marts whose plans already end in a table written to the shared folder (the
# sequential key step), so their publish only reads that table.
KEYED_MARTS = {"gold_dim_customers", "gold_fact_sales"}


def publish_mart(name: str, df: DataFrame, root: str) -> DataFrame:
    """Materialise ``df`` in the shared folder, then overwrite mart ``name``.

    The mart is fully computed before its old table is replaced, so a failing
    mart leaves its table as it was.
    """
    partition_by, sort_by = MART_LAYOUT[name]
    ready = df if name in KEYED_MARTS else cut_lineage(df, name)
    with sorted_read(df.sparkSession):
        return publish_table(ready, f"{root}/{name}", partition_by, sort_by, name=name)


def refresh(spark: SparkSession, raw: RawTables, root: str, run_ts: datetime | None = None,
            tags=None, built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the marts under ``root`` and report ``(table_name, row_count)``.

    ``tags`` selects marts by tag ('gold', 'daily', 'summary'); marts not
    selected are not written.  Refreshes of the same tables and clock into
    different folders may share ``built``: a mart that one of them has published
    is then written from that table, not computed again.
    """
    built = {} if built is None else built
    staged = stage(raw, publish=True)
    run_ts = run_ts or default_run_ts(spark)
    builders = mart_frames(staged, run_ts)
    wanted = [m for m in MART_TAGS if tags is None or tags in MART_TAGS[m]]
    counts = []
    mark = scratch_mark()
    try:
        for name in wanted:
            df = built[name] if name in built else builders[name]()
            built[name] = publish_mart(name, df, root)
            counts.append((name, built[name].count()))
    finally:
        # Published marts are read from their own location; the run's
        # intermediate tables are no longer needed.
        release_scratch(spark, mark)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_from(spark: SparkSession, source_dir: str, root: str | None = None,
                 run_ts: datetime | None = None, tags=None,
                 built: dict[str, DataFrame] | None = None) -> DataFrame:
    """:func:`refresh` over the raw tables of ``source_dir``."""
    raw = read_raw(spark, source_dir)
    return refresh(spark, raw, root or source_warehouse(spark, source_dir), run_ts, tags, built)
