"""Incremental upsert and streaming jobs reproduce the batch summary."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from compare import canon

from tillroll.functions.expressions import run_timestamp
from tillroll.plans import marts, staging
from tillroll.plans.audits import order_reasons
from tillroll.plans.incremental import upsert_daily_summary
from tillroll.schemas import RAW_ORDERS
from tillroll.sources.tables import read_table
from tillroll.streaming import daily_sales, quarantine

CUT = datetime(2026, 3, 1)


def _measures(df):
    return sorted(tuple(r) for r in df.drop("last_updated").collect())


def test_incremental_equals_full_rebuild_and_is_idempotent(spark, sf0001, scratch_dir):
    orders = read_table(spark, sf0001, "raw_orders")
    staged, summary = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "m")
    upsert_daily_summary(spark, orders.where(F.col("_ingested_at") < run_timestamp(CUT)), staged,
                         summary, CUT)
    second = orders.where(F.col("_ingested_at") >= run_timestamp(CUT))
    after = upsert_daily_summary(spark, second, staged, summary, datetime(2026, 4, 26))
    full = marts.gold_summary_daily_sales(staging.stage_orders(orders), datetime(2026, 4, 26))
    assert _measures(after) == _measures(full)
    touched = {r.order_date for r in staging.stage_orders(second).select("order_date").collect()}
    for r in after.collect():
        expected = datetime(2026, 4, 26) if r.sales_date in touched else CUT
        assert r.last_updated == expected
    before = sorted(after.collect())
    again = upsert_daily_summary(spark, second, staged, summary, datetime(2026, 4, 26))
    assert sorted(again.collect()) == before


def _feed(spark, orders, incoming, chunks):
    cuts = [None] + [datetime(2025, 1, 1), datetime(2025, 9, 1)][:chunks - 1] + [None]
    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = orders
        if lo is not None:
            part = part.where(F.col("_ingested_at") >= run_timestamp(lo))
        if hi is not None:
            part = part.where(F.col("_ingested_at") < run_timestamp(hi))
        part.repartition(2).write.parquet(os.path.join(incoming, f"load-{i}"))
        yield (spark.readStream.schema(RAW_ORDERS).option("recursiveFileLookup", "true")
                    .option("maxFilesPerTrigger", "1").parquet(incoming))


def test_stream_daily_sales_survives_restarts(spark, sf0001, scratch_dir):
    orders = read_table(spark, sf0001, "raw_orders")
    staged, summary = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "m")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for stream in _feed(spark, orders, os.path.join(scratch_dir, "in"), 3):
        q = daily_sales.start_daily_sales_stream(stream, staged, summary, ckpt,
                                                 trigger={"availableNow": True})
        q.awaitTermination()
    # a restart with nothing new changes nothing
    stream = spark.readStream.schema(RAW_ORDERS).option("recursiveFileLookup", "true") \
                  .parquet(os.path.join(scratch_dir, "in"))
    daily_sales.start_daily_sales_stream(stream, staged, summary, ckpt,
                                         trigger={"availableNow": True}).awaitTermination()
    got = daily_sales.stream_summary(spark, summary)
    full = marts.gold_summary_daily_sales(staging.stage_orders(orders), datetime(2026, 4, 26))
    assert sorted(tuple(r) for r in got.collect()) == _measures(full)


def test_stream_quarantine_equals_batch(spark, sf0001, scratch_dir):
    orders = read_table(spark, sf0001, "raw_orders")
    customers = read_table(spark, sf0001, "raw_customers")
    clean, bad = os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "q")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for stream in _feed(spark, orders, os.path.join(scratch_dir, "in"), 2):
        quarantine.start_quarantine_stream(stream, customers, clean, bad, ckpt,
                                           trigger={"availableNow": True}).awaitTermination()
    got_bad = quarantine.read_quarantine(spark, bad)
    got_clean = quarantine.read_clean(spark, clean)
    expected = order_reasons(orders, customers, check_duplicates=False)
    assert got_bad.count() + got_clean.count() == orders.count()
    assert canon(got_bad.collect()) == canon(expected.where(F.size("reasons") > 0).collect())
