"""The clock comes from outside, so data that ends early counts as stale, and
loads at one clock do not replace each other."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tillroll.operators.quality import freshness
from tillroll.plans.incremental import upsert_daily_summary
from tillroll.plans.jobs import Run
from tillroll.sources.tables import read_table


def test_feed_that_stopped_is_not_fresh(spark, sf0001):
    run = Run(spark, sf0001)
    early = run.summary().where(F.col("sales_date") <= date(2026, 4, 10))
    row = freshness(early, "sales_date", run.as_of).first()
    assert (row.days_behind, row.fresh) == (16, False)


def test_two_loads_at_one_clock_both_count(spark, sf0001, scratch_dir):
    orders = read_table(spark, sf0001, "raw_orders")
    half = F.pmod(F.xxhash64("order_id", "amount"), F.lit(2)) == 0
    clock, staged, summary = datetime(2026, 4, 26), scratch_dir + "/staged", scratch_dir + "/summary"
    for part in (half, ~half, ~half):  # the last load is repeated
        stored = upsert_daily_summary(spark, orders.where(part), staged, summary, clock)
    whole = Run(spark, sf0001).summary()
    total = lambda df: df.agg(F.sum("total_transactions"), F.sum("total_revenue")).first()
    assert total(stored) == total(whole)
