"""Hand-derived expectations on a small edge-case data set.

The rows are made up for the test: duplicate e-mails, NULL keys, a zero and a
negative-zero price, discounts below 0 and above 1, orphan customers.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_spine
from tillroll.functions.expressions import customer_segment, surrogate_key
from tillroll.operators import quality
from tillroll.plans import marts, models, staging
from tillroll.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS

AS_OF = datetime(2024, 3, 10)
T0 = datetime(2024, 3, 10, 1, 0, 0)


def d(s):
    return date.fromisoformat(s)


def ts(s):
    return datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def edge(spark):
    customers = spark.createDataFrame([
        (1, "Ada", "a@x.test", "C", "S", ts("2024-01-01"), T0),
        (2, "Ada B", "a@x.test", "C", "S", ts("2024-02-01"), T0),
        (3, "Bo", "A@x.test", "C", "S", ts("2024-01-05"), T0),
        (4, "Cy", None, "C", "S", ts("2024-01-02"), T0),
        (5, "Di", None, "C", "S", ts("2024-01-03"), T0),
        (6, "Ed", "e@x.test", "C", "S", None, T0),
        (7, "Eve", "e@x.test", "C", "S", ts("2024-02-02"), T0),
        (8, None, "t@x.test", "C", "S", ts("2024-01-09"), T0),
        (9, "Gus", "t@x.test", "C", "S", ts("2024-01-09"), T0),
    ], RAW_CUSTOMERS)
    products = spark.createDataFrame([
        (10, "Widget", "Tools", Decimal("99.99"), Decimal("60.00"), None, T0),
        (11, "Freebie", "Promo", Decimal("0.00"), Decimal("1.00"), None, T0),
        (12, "Glitch", "Promo", Decimal("-0.01"), Decimal("1.00"), None, T0),
        (13, "Unpriced", "Tools", None, Decimal("5.00"), None, T0),
    ], RAW_PRODUCTS)

    def o(oid, cid, pid, od, amount, disc):
        return (oid, cid, pid, d(od) if od else None,
                Decimal(amount) if amount is not None else None, 1 if oid != 101 else 2,
                Decimal(disc) if disc is not None else None, T0, T0, "f.csv")

    rows = [
        o(100, 2, 10, "2024-03-03", "1000.00", "0"),
        o(101, 2, 10, "2024-03-03", "1000.00", "0.5"),
        o(102, 3, 11, "2024-03-04", "499.99", None),
        o(103, 3, 99, "2024-03-09", "200.00", "-0.1"),
        o(103, 3, 10, "2024-03-09", "300.00", "0"),
        o(104, 1, 10, "2024-03-09", "100.00", "1.5"),
        o(105, 77, 12, "2024-03-08", "50.00", "0"),
        o(106, 5, 10, "2024-03-08", None, "0.1"),
        o(None, 2, 10, "2024-03-03", "10.00", "0"),
        o(107, None, 10, "2024-03-03", "10.00", "0"),
        o(108, 2, 10, None, "-5.00", "0"),
    ]
    # quantities as in the worked example: 103 ships 3 units, 102 one
    rows[3] = rows[3][:5] + (3,) + rows[3][6:]
    orders = spark.createDataFrame(rows, RAW_ORDERS)
    return customers, products, orders


def test_stage_customers_keeps_newest_per_email(edge):
    customers, _, _ = edge
    kept = sorted(r.id for r in staging.stage_customers(customers).collect())
    assert kept == [2, 3, 5, 6, 8]


def test_stage_customers_is_idempotent(edge, spark):
    customers, _, _ = edge
    once = staging.stage_customers(customers)
    again = staging.stage_customers(
        once.select(F.col("id").alias("customer_id"), "name", "email", "city", "state",
                    "created_at", F.lit(T0).cast("timestamp_ntz").alias("_ingested_at")))
    assert sorted(once.collect()) == sorted(again.collect())


def test_stage_orders_final_amount(edge):
    _, _, orders = edge
    staged = {(r.order_id, r.product_id): r for r in staging.stage_orders(orders).collect()}
    assert len(staged) == 8
    assert staged[(100, 10)].final_amount == Decimal("1000")
    assert staged[(101, 10)].final_amount == Decimal("500")
    assert staged[(102, 11)].final_amount == Decimal("499.99")
    assert staged[(103, 99)].final_amount == Decimal("200")
    assert staged[(104, 10)].final_amount == Decimal("-50")
    assert staged[(106, 10)].final_amount is None


def test_stage_products_drops_negative_prices(edge):
    _, products, _ = edge
    staged = {r.product_id: r for r in staging.stage_products(products).collect()}
    assert sorted(staged) == [10, 11, 13]
    assert staged[10].gross_margin == pytest.approx((99.99 - 60.0) / 99.99)
    assert staged[11].gross_margin is None
    assert staged[13].gross_margin is None


def test_order_metrics_profit_and_tiers(edge):
    customers, products, orders = edge
    m = models.order_metrics(staging.stage_orders(orders), staging.stage_products(products))
    got = {(r.order_id, r.product_name): r for r in m.collect()}
    assert got[(100, "Widget")].profit == pytest.approx(400, abs=1e-6)
    assert got[(100, "Widget")].order_value_segment == "High Value"
    assert got[(101, "Widget")].profit == pytest.approx(200, abs=1e-6)
    assert got[(101, "Widget")].order_value_segment == "Medium Value"
    assert got[(102, "Freebie")].profit == pytest.approx(-49499.01, abs=1e-6)
    assert got[(103, None)].profit is None
    assert got[(103, "Widget")].profit == pytest.approx(120, abs=1e-6)
    assert got[(104, "Widget")].profit == pytest.approx(-20, abs=1e-6)
    assert got[(105, None)].profit is None
    assert got[(106, "Widget")].order_value_segment == "Low Value"


def test_daily_summary(edge):
    _, _, orders = edge
    summary = marts.gold_summary_daily_sales(staging.stage_orders(orders), AS_OF)
    rows = summary.collect()
    assert [r.sales_date for r in rows] == [d("2024-03-09"), d("2024-03-08"), d("2024-03-04"),
                                            d("2024-03-03")]
    by = {r.sales_date: r for r in rows}
    r = by[d("2024-03-09")]
    assert (r.total_transactions, r.unique_customers, r.total_revenue) == (2, 2, Decimal("450"))
    assert r.avg_transaction_value == pytest.approx(150)
    assert (r.min_order_value, r.max_order_value, r.total_quantity_sold) == (
        Decimal("-50"), Decimal("300"), 5)
    r = by[d("2024-03-08")]
    assert (r.total_transactions, r.unique_customers, r.total_revenue) == (2, 2, Decimal("50"))
    assert r.avg_transaction_value == pytest.approx(50)
    r = by[d("2024-03-03")]
    assert (r.total_transactions, r.unique_customers, r.total_revenue, r.total_quantity_sold) == (
        2, 1, Decimal("1500"), 3)
    stale = quality.stale_rows(summary, "sales_date", AS_OF.date()).collect()
    assert sorted(r.sales_date for r in stale) == [d("2024-03-03"), d("2024-03-04")]


def test_dim_customers(edge):
    customers, _, orders = edge
    dim = marts.gold_dim_customers(staging.stage_customers(customers),
                                   staging.stage_orders(orders), AS_OF)
    rows = sorted(dim.collect(), key=lambda r: r.customer_key)
    assert [(r.customer_key, r.customer_id) for r in rows] == [(1, 2), (2, 3), (3, 5), (4, 6),
                                                                (5, 8)]
    exp = {2: (2, Decimal("1500"), 750, 7, "Active"), 3: (2, Decimal("999.99"), 333.33, 1, "Active"),
           5: (1, None, None, 2, "Active"), 6: (0, None, None, None, "Inactive"),
           8: (0, None, None, None, "Inactive")}
    for r in rows:
        total, ltv, avg, days, seg = exp[r.customer_id]
        assert r.total_orders == total
        assert r.lifetime_value == ltv
        assert (r.avg_order_value is None) == (avg is None)
        if avg is not None:
            assert r.avg_order_value == pytest.approx(avg, abs=0.01)
        assert r.days_since_last_order == days
        assert r.customer_segment == seg


def test_history_ranks_and_keeps_idle_customers(edge):
    customers, products, orders = edge
    hist = models.customer_order_history(staging.stage_customers(customers),
                                         staging.stage_orders(orders),
                                         staging.stage_products(products)).collect()
    by_cust = {}
    for r in hist:
        by_cust.setdefault(r.customer_id, []).append(r)
    assert sorted(r.recency_rank for r in by_cust[2]) == [1, 2]
    first = [r for r in by_cust[2] if r.recency_rank == 1][0]
    assert first.order_id == 100
    assert len(by_cust[6]) == 1 and by_cust[6][0].order_id is None
    assert by_cust[6][0].recency_rank == 1
    assert 77 not in by_cust and 1 not in by_cust


def test_customer_segment_bounds(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 4, 5, 9, 10)], "n bigint")
    got = [r.s for r in df.select(customer_segment("n").alias("s")).collect()]
    assert got == ["Inactive", "Active", "Active", "Regular", "Regular", "VIP"]


def test_surrogate_key(spark):
    df = spark.createDataFrame([(1, "a")], "a bigint, b string")
    row = df.select(surrogate_key("a", "b").alias("k2"), surrogate_key("a").alias("k1"),
                    surrogate_key(F.lit("a"), F.lit(None).cast("string")).alias("kn")).first()
    assert row.k2 == "610af274a922b06e4dd8edfef442beab"
    assert row.k1 == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.kn is None


def test_date_spine(spark):
    days = date_spine(spark, date(2024, 1, 1), date(2026, 4, 26))
    rows = days.orderBy("date_day").collect()
    assert len(rows) == 846 and rows[-1].date_day == date(2026, 4, 25)
    assert date_spine(spark, date(2024, 1, 2), date(2024, 1, 1)).count() == 0
