"""The scheduled daily run: land the drop, load raw tables, rebuild the
marts, then run the quality checks.

Each step is a Spark job composed from the library; a failing step raises and
stops the run (earlier tables stay as written).  Landed order records (CSV and
JSON) are appended to the raw orders the run reads, so the marts reflect the
day's files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.quality_report import quality_report
from tillroll.plans.refresh import MART_TAGS, refresh, stage
from tillroll.sources import landing, readback
from tillroll.sources.files import path_exists
from tillroll.sources.tables import RawTables, publish_table, read_raw
from tillroll.schemas import RAW_ORDERS


def daily_run(spark: SparkSession, drop_root: str, lake_root: str, source_dir: str,
              warehouse: str, run_ts: datetime) -> DataFrame:
    """Run the whole day and return the published quality report.

    A run is known by its clock: made again, it replaces the rows it landed.
    """
    run = f"{run_ts:%Y%m%d%H%M%S}"
    manifest = landing.land_drop(spark, drop_root, lake_root, run_ts, batch_id=int(run))
    lake = lake_root.rstrip("/") + "/raw"
    json_paths = [f"{drop_root.rstrip('/')}/{r.file_path}" for r in
                  manifest.where(F.col("success") & F.lower("file_path").endswith(".json"))
                          .select("file_path").collect()]
    json_orders = f"{warehouse}/raw_orders_json"
    loaded = readback.append_json_orders(spark, json_paths, f"{json_orders}/run={run}", run_ts, replace=True)
    if path_exists(spark, json_orders):  # earlier runs' rows too
        loaded = spark.read.schema(loaded.schema).parquet(json_orders)
    base = read_raw(spark, source_dir)
    names = RAW_ORDERS.fieldNames()
    orders = (base.orders.select(*names)
              .unionByName(readback.landed_orders(spark, lake, batches=True).select(*names))
              .unionByName(loaded.select(*names)))
    raw = RawTables(customers=base.customers, products=base.products, orders=orders)
    refresh(spark, raw, warehouse, run_ts)
    staged = stage(raw)
    tables = {"raw_customers": raw.customers, "raw_products": raw.products,
              "raw_orders": raw.orders, "stg_customers": staged.customers,
              "stg_products": staged.products, "stg_orders": staged.orders}
    for name in MART_TAGS:
        tables[name] = spark.read.parquet(f"{warehouse}/{name}")
    report = quality_report(spark, tables, run_ts.date())
    return publish_table(report, f"{warehouse}/quality_report", name="quality_report")
