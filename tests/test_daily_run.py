"""The daily run lands a drop, loads it with the raw tables, rebuilds the
marts and checks them.  The drop's files are made up for the test."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from tillroll.plans.daily import daily_run

RUN_TS = datetime(2026, 4, 26)
HEADER = "order_id,customer_id,product_id,order_date,amount,quantity,discount,created_at"


def test_daily_run_end_to_end(spark, sf0001, tmp_path):
    drop = tmp_path / "drop" / "inbox" / "2026-04-25"
    drop.mkdir(parents=True)
    (drop / "orders.csv").write_text(
        HEADER + "\n90000001,7,1,2026-04-25,10.00,1,0,2026-04-25T10:00:00\n", encoding="utf-8")
    (drop / "orders.json").write_text(json.dumps(
        [{"order_id": 90000002, "customer_id": 7, "order_date": "2026-04-25", "amount": "5.00"}]),
        encoding="utf-8")
    (drop / "broken.json").write_text("{oops", encoding="utf-8")
    warehouse = str(tmp_path / "warehouse")
    report = daily_run(spark, str(tmp_path / "drop"), str(tmp_path / "lake"), sf0001,
                       warehouse, RUN_TS).collect()
    assert len(report) == 33
    assert all(r.passed == (r.failures == 0) for r in report)
    fact = spark.read.parquet(os.path.join(warehouse, "gold_fact_sales"))
    landed = {r.sales_id for r in fact.where(F.col("sales_id") >= 90000000).collect()}
    assert landed == {90000001, 90000002}

    # A retry with the same clock replaces what the run landed before.
    daily_run(spark, str(tmp_path / "drop"), str(tmp_path / "lake"), sf0001, warehouse, RUN_TS).collect()
    again = spark.read.parquet(os.path.join(warehouse, "gold_fact_sales"))
    assert again.where(F.col("sales_id") >= 90000000).count() == 2
