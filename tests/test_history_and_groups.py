"""Customer history by loads, connected records, and the demand forecast.  All rows are made up."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tillroll.operators.components import shared_value_components
from tillroll.plans.customer_history import merge_snapshot
from tillroll.plans.demand_forecast import demand_forecast
from tillroll.schemas import RAW_CUSTOMERS


def test_history_does_not_depend_on_loads(spark, tmp_path):
    def row(customer, city, day):
        values = {"customer_id": customer, "name": "N", "city": city, "_ingested_at": datetime(2026, 1, day)}
        return tuple(values.get(f.name) for f in RAW_CUSTOMERS.fields)

    rows = [row(1, "A", 1), row(1, "A", 2), row(1, "B", 3), row(1, "B", 3), row(1, "A", 4), row(2, None, 1),
            row(2, None, 5), row(2_000_000, "a", 2), row(2_000_000, "a ", 4)]
    loads = spark.createDataFrame(rows, RAW_CUSTOMERS)
    found = []
    for name, cuts in {"one": [1], "each": [1, 2, 3, 4, 5], "again": [1, 3, 3, 5, 5]}.items():
        for first, after in zip(cuts, [*cuts[1:], 6]):
            day = F.dayofmonth("_ingested_at")
            load = loads.where((day >= first) & (day < max(after, first + 1)))
            table = merge_snapshot(spark, load, str(tmp_path / name))
        found.append(sorted((r.customer_id, r.city or "", r.valid_from.day, r.valid_to and r.valid_to.day)
                            for r in table.collect()))
    assert found[0] == [(1, "A", 1, 3), (1, "A", 4, None), (1, "B", 3, 4), (2, "", 1, None),
                        (2_000_000, "a", 2, 4), (2_000_000, "a ", 4, None)]
    assert found[1] == found[2] == found[0]


def test_components_of_chains_and_a_hub(spark):
    pick = random.Random(4)
    links = [(i, f"chain{i // 2}") for i in range(40)] + [(i, f"chain{(i + 1) // 2 + 100}") for i in range(1, 39)]
    links += [(i, "hub") for i in range(100, 400)] + [(pick.randint(390, 500), f"v{pick.randint(0, 60)}") for _ in range(80)]
    links += [(600, None), (601, None), (602, "alone")]
    parent = {node: node for node, _ in links}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for node, value in links:
        if value is not None:
            a, b = root(node), root(first.setdefault(value, node))
            parent[max(a, b)] = min(a, b)
    found = shared_value_components(spark.createDataFrame(links, "id long, value string"), "id", "value")
    assert {r.id: r.component for r in found.collect()} == {node: root(node) for node in parent}


def test_forecast_ignores_later_sales(spark):
    last = date(2026, 3, 28)
    rows = [(name, last - timedelta(days=d), d * 100 + i) for name, n in (("a", 20), (None, 2))
            for d in range(-5, 200) for i in range(n * (1 + (d % 7 == 0)))]
    fact = spark.createDataFrame(rows, "category string, order_date date, sales_id long")
    known = demand_forecast(fact.where(F.col("order_date") <= F.lit(last)), last)
    found = {(r.category, r.order_date): (r.actual_orders, r.forecast_orders) for r in demand_forecast(fact, last).collect()}
    assert {(r.category, r.order_date): r.forecast_orders for r in known.collect()} == {k: v[1] for k, v in found.items()}
    assert len(found) == 56 and found["a", last + timedelta(days=1)][0] == 20
    assert abs(found["a", last + timedelta(days=7)][1] - 40) < 2 and abs(found[None, last + timedelta(days=8)][1] - 2) < 1
