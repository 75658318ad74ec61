"""How many orders each customer will place next, learned from how past ones went on."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# Periods of history that a forecast looks at.
PERIODS = 6
# Orders in the latest period from which a customer's own count says more than the rates do.
BUSY = 50


def orders_by_period(orders: DataFrame, last_day: date, days: int) -> DataFrame:
    """Distinct orders per customer: ``next`` after ``last_day``, ``p0`` before it, ``p1`` before that.

    The oldest orders of all count in the last column, ``p6``.
    """
    period = F.floor(F.date_diff(F.lit(last_day), "order_date") / days)
    each = (orders.select("customer_id", "order_id", period.alias("period"))
                  .where("period >= -1").withColumn("period", F.least("period", F.lit(PERIODS))).distinct())
    return each.groupBy("customer_id").agg(F.count_if(F.col("period") == -1).alias("next"), *[
        F.count_if(F.col("period") == i).alias(f"p{i}") for i in range(PERIODS + 1)])


def fit_rates(counts: DataFrame) -> np.ndarray | None:
    """What one order of each earlier period says about the latest one, and a constant.

    Weighted least squares over all customers: a busy customer's count varies more, so
    it weighs less.  Spark sums the products; only a small matrix is solved here.
    """
    seen = [F.col(f"p{i}").cast("double") for i in range(1, PERIODS + 1)]
    weight = 1 / (1 + sum(seen))
    terms = [*seen, F.lit(1.0)]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    sums = counts.where(sum(seen) > 0).agg(
        *[F.sum(weight * terms[i] * terms[j]) for i, j in pairs], *[F.sum(weight * t * F.col("p0")) for t in terms]).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    return np.linalg.lstsq(products, np.array(sums[len(pairs):]), rcond=1e-9)[0]


def customer_order_forecast(orders: DataFrame, customers: DataFrame, last_day: date, days: int = 90) -> DataFrame:
    """``forecast_orders`` for the ``days`` after ``last_day`` beside ``actual_orders``.

    One row per customer of ``customers`` with an order up to ``last_day``.  The rates
    come from the latest period as seen from the ones before, so later orders have no
    influence.  Without any earlier orders the latest count is repeated.
    """
    # Counted before the join, so that no task holds all orders of a busy customer.
    known = orders_by_period(orders, last_day, days).join(customers, "customer_id", "left_semi")
    counts = cut_lineage(known, "order-periods")
    rates = fit_rates(counts)
    history = [F.col(f"p{i}") for i in range(PERIODS)]
    expected = F.col("p0").cast("double")
    if rates is not None:
        # One period on, the last two columns are the oldest orders together.
        history[-1] = history[-1] + F.col(f"p{PERIODS}")
        usual = sum((c * float(r) for c, r in zip(history, rates)), F.lit(float(rates[-1])))
        own = F.col("p0") / (F.col("p0") + BUSY)
        expected = own * expected + (1 - own) * usual
    return counts.where(sum(F.col(f"p{i}") for i in range(PERIODS + 1)) > 0).select(
        "customer_id", F.col("next").alias("actual_orders"), F.greatest(expected, F.lit(0.0)).alias("forecast_orders"))
