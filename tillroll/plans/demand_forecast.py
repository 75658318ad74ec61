"""Daily orders per category, forecast from their level, trend and weekday pattern."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weeks of history that the weekday pattern and the level are learned from.
PATTERN_WEEKS = 26
# Shares by which a new week may correct the level; the best on past weeks is taken.
RATES = (0.05, 0.1, 0.2, 0.3, 0.5)


def _level(weeks: np.ndarray, rate: float, ahead: int = 4) -> tuple[float, float]:
    """(level behind the last week, squared error ``ahead`` weeks on) of smoothing."""
    level, error, seen = weeks[0], 0.0, []
    for i, value in enumerate(weeks):
        seen.append(level)
        if i >= ahead:
            error += (value - seen[i - ahead + 1]) ** 2
        level += rate * (value - level)
    return level, error


def forecast_days(counts: np.ndarray, days: int) -> np.ndarray:
    """The expected counts of the days after a series of daily counts.

    Weekly sums are smoothed at the rate that would have forecast past weeks best,
    and split by the share of each weekday.
    """
    counts = counts[-7 * min(PATTERN_WEEKS, len(counts) // 7):] if len(counts) >= 7 else np.pad(counts, (7 - len(counts), 0))
    weeks = counts.reshape(-1, 7)
    sums = weeks.sum(axis=1).astype(float)
    level, _ = min((_level(sums, rate) for rate in RATES), key=lambda found: found[1])
    total = sums.sum()
    shares = (weeks.sum(axis=0) + 1) / (total + 7)
    return np.resize(level * shares, days)


def demand_forecast(fact: DataFrame, last_day: date, days: int = 28) -> DataFrame:
    """``forecast_orders`` per category and day after ``last_day``, beside ``actual_orders``.

    One row for each category sold up to ``last_day``, NULL included, and each of the
    ``days`` that follow.  Only sales up to ``last_day`` are learned from; the model
    sees one number per category and day.
    """
    daily = fact.groupBy("category", "order_date").agg(F.count_distinct("sales_id").alias("orders"))
    start = last_day - timedelta(days=7 * PATTERN_WEEKS - 1)

    def forecast(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(7 * PATTERN_WEEKS, np.int64)
        at = np.array([(d - start).days for d in rows["order_date"]])
        counts[at[at >= 0]] = rows["orders"].to_numpy()[at >= 0]
        counts = counts[7 * (max(at.min(), 0) // 7):]  # a young category has a short history
        return pd.DataFrame({"category": [key[0]] * days,
                             "order_date": [last_day + timedelta(days=i + 1) for i in range(days)],
                             "forecast_orders": forecast_days(counts, days)})

    expected = daily.where(F.col("order_date") <= F.lit(last_day)).groupBy("category").applyInPandas(
        forecast, "category string, order_date date, forecast_orders double")
    actual = daily.where(F.col("order_date") > F.lit(last_day)).withColumnsRenamed({"category": "sold", "order_date": "day"})
    same = F.col("category").eqNullSafe(F.col("sold")) & (F.col("order_date") == F.col("day"))
    return expected.join(actual, same, "left").select(
        "category", "order_date", F.coalesce("orders", F.lit(0)).alias("actual_orders"), "forecast_orders")
