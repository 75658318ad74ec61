"""Builds compared and checked before publishing, refunds, and the forecast per customer.  All rows are made up."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillroll.plans import build_diff, jobs
from tillroll.plans.catalog import publish_checked_marts, publish_marts
from tillroll.plans.customer_forecast import customer_order_forecast
from tillroll.plans.returns import order_net_sales
from tillroll.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from tillroll.sources.tables import RawTables, read_raw

DAY = datetime(2026, 1, 1)


def rows_of(schema, *rows):
    rows = [{"_ingested_at": DAY} | row for row in rows]
    return [tuple(Decimal(row[f.name]) if f.name in ("amount", "price") and row.get(f.name) else row.get(f.name)
                  for f in schema.fields) for row in rows]


def test_changes_count_repeated_rows(spark, scratch_dir):
    old = [(1, None), (1, None), (1, None), (2, "a"), (3, "b"), (3, "B")]
    new = [(None, 1), (None, 1), ("a", 2), ("a", 2), ("c", 3)]
    tables = ({"t": spark.createDataFrame(old, "k int, v string")}, {"t": spark.createDataFrame(new, "v string, k int")})
    assert [tuple(r) for r in build_diff.compare_builds(*tables, scratch_dir).collect()] == [("t", 3, 3, 2)]
    written = {tuple(r) for r in spark.read.parquet(scratch_dir + "/t").collect()}
    assert written == {(1, None, 1, 0), (2, "a", 0, 1), (3, "b", 1, 0), (3, "B", 1, 0), (3, "c", 0, 1)}


def test_kept_rows_are_counted_but_not_stored(spark, scratch_dir, monkeypatch):
    stored, cut = [], build_diff.cut_lineage

    def watched(df, name):
        table = cut(df, name)
        stored.append(table.count())
        return table

    monkeypatch.setattr(build_diff, "cut_lineage", watched)
    rows = [(None, None), (None, None), (1, None), (2, "a"), (2, "a"), (3, "b")]
    same, other, none = (spark.createDataFrame(r, "k int, v string") for r in (rows, rows[1:] + [(4, "")], []))
    old = {"same": same, "other": same, "filled": none, "emptied": same, "none": none}
    new = {"same": same, "other": other, "filled": same, "emptied": none, "none": none}
    found = build_diff.compare_builds(old, new, scratch_dir).collect()
    assert [tuple(r) for r in found] == [
        ("same", 6, 0, 0), ("other", 5, 1, 1), ("filled", 0, 0, 6), ("emptied", 0, 6, 0), ("none", 0, 0, 0)]
    assert stored == [0, 2, 4, 4, 0]
    assert {tuple(r) for r in spark.read.parquet(scratch_dir + "/other").collect()} == {
        (None, None, 1, 0), (4, "", 0, 1)}


def test_mart_changes_equal_brute_force(spark, sf0001, scratch_dir):
    raw, now = read_raw(spark, sf0001), datetime(2026, 4, 26)
    old = build_diff.unkeyed_marts(jobs.stage(jobs.loaded_before(raw, datetime(2026, 4, 1))), now)
    new = build_diff.unkeyed_marts(jobs.stage(raw), now)
    found = {r.table_name: tuple(r)[1:] for r in build_diff.compare_builds(old, new, scratch_dir).collect()}
    for name in old:
        a, b = (Counter(map(tuple, side[name].collect())) for side in (old, new))
        assert found[name] == ((a & b).total(), (a - b).total(), (b - a).total())


def test_failed_marts_are_held_back(spark, scratch_dir):
    customers = spark.createDataFrame(rows_of(RAW_CUSTOMERS, {"customer_id": 1, "name": "N", "email": "e"}), RAW_CUSTOMERS)
    products = spark.createDataFrame(rows_of(RAW_PRODUCTS, {"product_id": 1, "price": 3}), RAW_PRODUCTS)
    today = date(2026, 1, 1)

    def raw(*amounts):
        orders = [{"order_id": i, "customer_id": 1, "product_id": 1, "order_date": today, "amount": a} for i, a in enumerate(amounts)]
        return RawTables(customers, products, spark.createDataFrame(rows_of(RAW_ORDERS, *orders), RAW_ORDERS))

    publish_marts(spark, raw(5), scratch_dir, DAY, "held")
    for _ in range(2):  # running it again changes nothing
        state = publish_checked_marts(spark, raw(5, 6, -1), scratch_dir, DAY + timedelta(hours=1), "held").collect()
        found = {r.table_name: tuple(r)[1:] for r in state}
        assert found["gold_fact_sales"] == (["sale_amount.sales_amount_positive"], False, 1, DAY)
        assert found["gold_dim_customers"] == ([], True, 1, DAY + timedelta(hours=1))
        assert spark.newSession().table("held.gold_fact_sales").count() == 1
    first = publish_checked_marts(spark, raw(-1), scratch_dir, DAY, "never_held").collect()
    assert [tuple(r)[1:] for r in first if r.table_name == "gold_fact_sales"] == [
        (["sale_amount.sales_amount_positive"], False, 0, None)]


def test_returns_never_repeat_an_order(spark):
    order = {"order_id": 1, "customer_id": 1, "order_date": date(2026, 1, 1), "amount": 100}
    orders = rows_of(RAW_ORDERS, order, order, order | {"amount": 90, "_ingested_at": DAY + timedelta(days=1)},
                     order | {"order_id": 2, "amount": None}, order | {"order_id": 3, "customer_id": None})
    returns = [(1, 1, 10, DAY), (1, 1, 20, DAY + timedelta(days=1)), (1, 1, 20, DAY + timedelta(days=1)), (2, 1, -5, DAY),
               (3, 1, None, DAY), (4, 2, 7, DAY), (5, 1, 50, DAY), (5, None, 50, DAY + timedelta(days=1)), (6, 99, 1, DAY)]
    returns = spark.createDataFrame(returns, "return_id long, order_id long, refund_amount long, _ingested_at timestamp_ntz")
    found = order_net_sales(spark.createDataFrame(orders, RAW_ORDERS), returns).collect()
    assert sorted((r.order_id, r.corrected, r.return_count, r.refunded, r.net_amount) for r in found) == [
        (1, True, 3, 15, 75), (2, False, 1, 7, None)]


def test_customer_forecast_beats_the_latest_count(spark, sf001):
    run = jobs.Run(spark, sf001)
    last = date(2026, 1, 25)
    orders, customers = run.staged.orders.cache(), run.raw.customers
    found = customer_order_forecast(orders, customers, last).collect()
    latest = Counter(r.customer_id for r in orders.where("order_date BETWEEN '2025-10-28' AND '2026-01-25'")
                     .select("customer_id", "order_id").distinct().collect())
    error = sum(abs(r.forecast_orders - r.actual_orders) for r in found)
    assert error <= 0.88 * sum(abs(latest[r.customer_id] - r.actual_orders) for r in found)
    assert abs(sum(r.forecast_orders for r in found) / sum(r.actual_orders for r in found) - 1) < 0.2
    early = customer_order_forecast(orders.where("order_date <= '2026-01-25'"), customers, last).collect()
    assert {(r.customer_id, round(r.forecast_orders, 6)) for r in early} == {
        (r.customer_id, round(r.forecast_orders, 6)) for r in found}
    assert customer_order_forecast(orders.limit(0), customers, last).collect() == []
    one = orders.where("order_date = '2026-01-20'")
    assert {r.forecast_orders for r in customer_order_forecast(one, customers, last).collect()} >= {1.0}
