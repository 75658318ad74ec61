"""Laws the marts must keep whatever the data and the partitioning."""

from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import canon
from tillroll.functions.expressions import final_amount, profit
from tillroll.plans import marts, staging
from tillroll.sources.tables import read_raw

RUN_TS = datetime(2026, 4, 26)


def test_revenue_law_and_key_ranges(spark, odd_dir):
    raw = read_raw(spark, odd_dir)
    so, sp, sc = (staging.stage_orders(raw.orders), staging.stage_products(raw.products),
                  staging.stage_customers(raw.customers))
    staged_total = so.agg(F.sum("final_amount")).first()[0]
    summary_total = marts.gold_summary_daily_sales(so, RUN_TS).agg(
        F.sum("total_revenue")).first()[0]
    assert staged_total == summary_total
    for df, key in ((marts.gold_fact_sales(so, sp, RUN_TS), "sales_key"),
                    (marts.gold_dim_customers(sc, so, RUN_TS), "customer_key")):
        r = df.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"),
                   F.count_distinct(key).alias("d")).first()
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    results = []
    prior = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            raw = read_raw(spark, sf001)
            so, sc = staging.stage_orders(raw.orders), staging.stage_customers(raw.customers)
            results.append(canon(marts.gold_dim_customers(sc, so, RUN_TS).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prior)
    assert results[0] == results[1]


money = st.decimals(min_value=Decimal("-10000"), max_value=Decimal("10000"), places=2,
                    allow_nan=False, allow_infinity=False)
fraction = st.one_of(st.none(), st.decimals(min_value=Decimal("-1"), max_value=Decimal("2"),
                                            places=4, allow_nan=False, allow_infinity=False))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), money), fraction, st.one_of(st.none(), money),
                          money), min_size=1, max_size=40))
def test_amount_and_profit_rules(spark, rows):
    df = spark.createDataFrame(rows, "amount decimal(18,2), discount decimal(5,4), "
                                     "price decimal(18,2), cost decimal(18,2)")
    got = df.select(final_amount().alias("fa"), "price", "cost").select(
        "fa", profit("fa", "price", "cost").alias("p")).collect()
    for (amount, discount, price, cost), r in zip(rows, got):
        fa = None if amount is None else (
            amount * (1 - discount) if discount is not None and discount > 0 else amount)
        assert r.fa == fa
        if fa is None or price is None or price + Decimal("0.01") == 0:
            assert r.p is None
        else:
            expected = float(fa) - float(fa) / float(price + Decimal("0.01")) * float(cost)
            assert abs(r.p - expected) <= 1e-6 * max(1.0, abs(expected))
