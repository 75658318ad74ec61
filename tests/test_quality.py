"""Quality checks find planted violations.  Rows are made up for the test."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.operators.profile import profile_columns
from tillroll.plans import audits, reports


def test_checks_on_planted_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", Decimal("1.00")), (1, "a", Decimal("-1.00")), (2, None, None),
         (None, "b", Decimal("0.00")), (3, "A", Decimal("5.00"))],
        "id bigint, tag string, amount decimal(18,2)")
    assert quality.not_null(df, "id").count() == 1
    assert [(r.id, r.row_count) for r in quality.unique(df, "id").collect()] == [(1, 2)]
    assert [(r.tag, r.row_count) for r in quality.unique(df, "tag").collect()] == [("a", 2)]
    assert quality.accepted_range(df, "amount", min_value=0).count() == 1
    bad = {r.tag: r.row_count for r in quality.accepted_values(df, "tag", ["a"]).collect()}
    assert bad == {"b": 1, "A": 1}
    assert quality.no_nulls_in_key_columns(df, ["id", "tag"]).count() == 2
    assert quality.no_nulls_in_key_columns(df, []).count() == 0
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    assert [r.id for r in quality.relationships(df, "id", parent, "id").collect()] == [3]


def test_invalid_segments_with_corrupted_labels(spark):
    dim = spark.createDataFrame(
        [(1, "VIP"), (2, "vip"), (3, None), (4, "Inactive "), (5, "Active")],
        "customer_key bigint, customer_segment string")
    assert sorted(r.customer_key for r in quality.invalid_segments(dim).collect()) == [2, 4]


def test_freshness(spark):
    as_of = date(2026, 4, 26)
    s = spark.createDataFrame([(date(2026, 4, 24),), (date(2026, 1, 1),)], "sales_date date")
    r = quality.freshness(s, "sales_date", as_of).first()
    assert (r.newest_sales_date, r.days_behind, r.fresh) == (date(2026, 4, 24), 2, True)
    empty = spark.createDataFrame([], "sales_date date")
    r = quality.freshness(empty, "sales_date", as_of).first()
    assert r.newest_sales_date is None and r.fresh is False


def test_profile_counts(spark):
    df = spark.createDataFrame([("a", Decimal("1.0")), ("a", Decimal("1.00")), (None, None),
                                ("A", Decimal("2"))], "s string, d decimal(18,2)")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count)
           for r in profile_columns(df, "t").collect()}
    assert got == {"s": (4, 1, 2), "d": (4, 1, 2)}


def test_quarantine_split_is_a_partition_of_the_input(spark):
    t = datetime(2026, 1, 1)
    cols = ("order_id bigint, customer_id bigint, product_id bigint, order_date date, "
            "amount decimal(18,2), quantity bigint, discount decimal(5,4), "
            "created_at timestamp_ntz, _ingested_at timestamp_ntz, _source_file string")
    d = date(2026, 1, 1)
    orders = spark.createDataFrame([
        (1, 1, 1, d, Decimal("1"), 1, None, t, t, "f"),
        (1, 1, 1, d, Decimal("1"), 1, None, t, t, "f"),
        (2, 9, 1, d, Decimal("-1"), 1, None, t, t, "f"),
        (None, None, 1, None, None, 1, None, t, t, "f"),
        (3, 1, 1, d, Decimal("5"), 1, None, t, t, "f"),
    ], cols)
    customers = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    clean, bad = audits.quarantine_split(orders, customers)
    assert clean.count() + bad.count() == orders.count()
    reasons = sorted(tuple(r.reasons) for r in bad.collect())
    assert reasons == [("duplicate_order_id",), ("duplicate_order_id",),
                       ("negative_amount", "unknown_customer"),
                       ("null_amount", "null_customer_id", "null_order_date", "null_order_id")]


def test_merge_is_order_free_and_idempotent(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    cols = ("order_id bigint, customer_id bigint, product_id bigint, order_date date, "
            "amount decimal(18,2), quantity bigint, discount decimal(5,4), "
            "created_at timestamp_ntz, _ingested_at timestamp_ntz, _source_file string")
    d = date(2026, 1, 1)
    a = spark.createDataFrame([(1, 1, 1, d, Decimal("1"), 1, None, t1, t1, "a"),
                               (2, 1, 1, d, Decimal("2"), 1, None, t1, t1, "a")], cols)
    b = spark.createDataFrame([(1, 1, 1, d, Decimal("9"), 1, None, t2, t2, "b"),
                               (2, 1, 1, d, Decimal("3"), 1, None, t1, t1, "b"),
                               (None, 1, 1, d, Decimal("3"), 1, None, t2, t2, "b")], cols)
    ab = audits.merge_latest_orders(audits.merge_latest_orders(None, a), b)
    ba = audits.merge_latest_orders(audits.merge_latest_orders(None, b), a)
    again = audits.merge_latest_orders(ab, b)
    rows = sorted(ab.collect())
    assert rows == sorted(ba.collect()) == sorted(again.collect())
    assert [(r.order_id, str(r.amount), r._source_file) for r in rows] == [
        (1, "9.00", "b"), (2, "3.00", "b")]


def test_category_affinity_brute_force(spark):
    orders = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (3, 12), (3, 12), (4, 13)],
        "customer_id bigint, product_id bigint")
    products = spark.createDataFrame(
        [(10, "A"), (11, "B"), (12, "b"), (13, None), (11, "B")], "product_id bigint, category string")
    got = {(r.category_a, r.category_b): r.customers
           for r in reports.category_affinity(orders, products).collect()}
    assert got == {("A", "B"): 2, ("A", "b"): 1, ("B", "b"): 1}


def test_approximate_measures_within_bounds(spark, sf001):
    from tillroll.plans.jobs import Run
    run = Run(spark, sf001)
    approx = reports.approx_daily_unique_customers(run.staged.orders)
    exact = run.staged.orders.groupBy("order_date").agg(
        F.count_distinct("customer_id").alias("exact"))
    rows = approx.join(exact, "order_date").collect()
    within5 = 0
    for r in rows:
        err = abs(r.approx_customers - r.exact) / max(r.exact, 1)
        assert err <= 0.10
        if r.exact <= 100:
            assert r.approx_customers == r.exact
        within5 += err <= 0.05
    assert within5 >= 0.99 * len(rows)
    q = reports.approx_order_value_quantiles(run.staged.orders)
    values = {}
    for r in run.staged.orders.where("final_amount IS NOT NULL").select(
            "order_date", "final_amount").collect():
        values.setdefault(r.order_date, []).append(float(r.final_amount))
    import math
    for r in q.collect():
        v = sorted(values[r.order_date])
        n = len(v)
        assert r.n_values == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and any(abs(k - target) <= slack for k in range(ranks[0], ranks[-1] + 1))


def test_merge_load_by_load_equals_one_merge_and_is_idempotent(spark, sf0001, tmp_path):
    from compare import canon
    from tillroll.plans.orders_current import merge_load
    from tillroll.sources.tables import read_table
    orders = read_table(spark, sf0001, "raw_orders")
    table = str(tmp_path / "current")
    merge_load(spark, orders.where(F.col("_ingested_at") < F.lit("2025-06-01").cast("timestamp_ntz")),
               table, range_width=1000)
    later = orders.where(F.col("_ingested_at") >= F.lit("2025-06-01").cast("timestamp_ntz"))
    stepwise = canon(merge_load(spark, later, table, range_width=1000).collect())
    again = canon(merge_load(spark, later, table, range_width=1000).collect())
    once = canon(audits.merge_latest_orders(None, orders).collect())
    assert stepwise == once == again
