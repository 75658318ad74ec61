"""A customer with a large part of all orders must not fill one task.

Orders are counted or dealt out before a join by customer could gather them.
"""

from datetime import date
from decimal import Decimal

import pytest

from tillroll.plans import customer_forecast, reports, sales_cube


@pytest.fixture()
def orders(spark):
    rows = [(i, 7 if i % 2 else i, date(2025, 1 + i % 6, 1 + i % 28)) for i in range(60)]
    return spark.createDataFrame(rows, "order_id long, customer_id long, order_date date")


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame([(7, 7, "x"), (2, 2, "y")], "id long, customer_id long, state string")


def _left_of_semi_join(df):
    """The first step below the semi join on the side of the orders."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return lines[next(i for i, line in enumerate(lines) if "Join LeftSemi" in line) + 1]


class Stop(Exception):
    """Ends a job at the step that is looked at."""


def _caught(monkeypatch, module, name):
    seen = []

    def catch(df, *args):
        seen.append(df)
        raise Stop
    monkeypatch.setattr(module, name, catch)
    return seen


def test_cohorts_reduce_orders_before_the_join(orders, customers):
    assert "Aggregate" in _left_of_semi_join(reports.customer_cohorts(customers, orders))


def test_cube_deals_sales_out_after_the_join(spark, customers, monkeypatch):
    fact = spark.createDataFrame([(2025, 1, "c", 1, 7, Decimal(3), 2)], "sales_year int, sales_month int, "
                                 "category string, sales_id long, customer_id long, sale_amount decimal(25,6), quantity long")
    seen = _caught(monkeypatch, sales_cube, "cut_lineage")
    with pytest.raises(Stop):
        sales_cube.sales_cube(fact, customers)
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression [sales_id") < plan.index("Join LeftOuter")
def test_forecast_counts_orders_before_the_join(orders, customers, monkeypatch):
    seen = _caught(monkeypatch, customer_forecast, "cut_lineage")
    with pytest.raises(Stop):
        customer_forecast.customer_order_forecast(orders, customers, date(2025, 5, 1))
    assert "Aggregate" in _left_of_semi_join(seen[0])


def test_reactivations_reduce_orders_before_the_join(orders, customers, monkeypatch):
    seen = _caught(monkeypatch, reports, "with_group_row_number")
    with pytest.raises(Stop):
        reports.customer_reactivations(customers, orders)
    assert "Aggregate" in _left_of_semi_join(seen[0])
