"""Scalar business rules as Spark column expressions.

All of them are built-in expressions, so they stay inside whole-stage codegen.
Money is added, summed and discounted in exact decimal arithmetic; quotients
are computed in double from exact operands.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINAL_AMOUNT_TYPE = T.DecimalType(25, 6)

# Order value tiers: lower bounds of final_amount, highest first.
ORDER_VALUE_TIERS = [(1000, "High Value"), (500, "Medium Value")]
ORDER_VALUE_DEFAULT = "Low Value"

# Customer segments: lower bounds of distinct orders, highest first.
CUSTOMER_SEGMENTS = [(10, "VIP"), (5, "Regular"), (1, "Active")]
CUSTOMER_SEGMENT_DEFAULT = "Inactive"
SEGMENT_LABELS = ["VIP", "Regular", "Active", "Inactive"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def final_amount(amount="amount", discount="discount") -> Column:
    """Discounted amount: ``amount * (1 - discount)`` when the discount is
    above 0, else ``amount``.  A NULL or negative discount is ignored and one
    above 1 flips the sign; quantity plays no part.  Exact, decimal(25,6)."""
    a, d = _col(amount), _col(discount)
    discounted = a * (F.lit(Decimal("1")) - d)
    return F.when(d > 0, discounted).otherwise(a).cast(FINAL_AMOUNT_TYPE)


def profit(final_amount_col="final_amount", price="price", cost="cost") -> Column:
    """Implied profit ``final - (final / (price + 0.01)) * cost`` as a double.

    Units are implied from revenue.  NULL when any input is NULL or the
    divisor ``price + 0.01`` is zero (a price of -0.01)."""
    fa, p, c = _col(final_amount_col), _col(price), _col(cost)
    divisor = (p + F.lit(Decimal("0.01"))).cast("double")
    fa_d = fa.cast("double")
    return F.when(divisor != 0, fa_d - (fa_d / divisor) * c.cast("double"))


def order_value_segment(amount="final_amount") -> Column:
    """'High Value' from 1000, 'Medium Value' from 500, else (NULL too) 'Low Value'."""
    a = _col(amount)
    expr = None
    for bound, label in ORDER_VALUE_TIERS:
        expr = F.when(a >= bound, label) if expr is None else expr.when(a >= bound, label)
    return expr.otherwise(ORDER_VALUE_DEFAULT)


def customer_segment(total_orders="total_orders") -> Column:
    """'VIP' from 10 distinct orders, 'Regular' from 5, 'Active' from 1, else 'Inactive'."""
    n = _col(total_orders)
    expr = None
    for bound, label in CUSTOMER_SEGMENTS:
        expr = F.when(n >= bound, label) if expr is None else expr.when(n >= bound, label)
    return expr.otherwise(CUSTOMER_SEGMENT_DEFAULT)


def gross_margin(price="price", cost="cost") -> Column:
    """``(price - cost) / price`` as a double; NULL at a zero or NULL price."""
    p, c = _col(price), _col(cost)
    return F.when(p != 0, (p - c).cast("double") / p.cast("double"))


def day_of_week(d="order_date") -> Column:
    """Day of the week, Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def days_since(d, as_of) -> Column:
    """Whole days from ``d`` to ``as_of``; negative when ``d`` is later."""
    return F.datediff(as_of_literal(as_of), _col(d)).cast("int")


def mean(c) -> Column:
    """Mean of the non-NULL values as a double, summed exactly first."""
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def run_timestamp(run_ts: datetime) -> Column:
    """The run clock as a zone-less timestamp literal.

    Built from ISO text, so neither the Python process's zone nor the
    session's zone can shift it.
    """
    return F.lit(run_ts.isoformat(sep=" ")).cast(T.TimestampNTZType())


def as_of_literal(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        as_of = as_of.date()
    if isinstance(as_of, date):
        return F.lit(as_of)
    return F.lit(as_of).cast("date")


def surrogate_key(*cols) -> Column:
    """Hex MD5 of the fields as text, joined by ``'||'``.

    Any NULL field gives NULL (``concat`` semantics).  Dates render as
    YYYY-MM-DD and integers in plain decimal."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("||"))
        parts.append(_col(c).cast("string"))
    return F.md5(F.concat(*parts))
