"""Monthly growth on rows whose results follow by hand."""

from decimal import Decimal

from tillroll.plans.reports import category_revenue_growth


def test_growth_needs_the_month_before(spark):
    rows = [(2024, 12, "a", 100), (2025, 1, "a", 125), (2025, 3, "a", 50), (2025, 4, "a", None),
            (2025, 1, None, 0), (2025, 2, None, 10)]
    monthly = spark.createDataFrame([(y, m, c, None if r is None else Decimal(r)) for y, m, c, r in rows],
                                    "sales_year int, sales_month int, category string, revenue decimal(35,6)")
    found = {(r.sales_year, r.sales_month, r.category): (r.previous_revenue, r.growth)
             for r in category_revenue_growth(monthly).collect()}
    assert found == {(2024, 12, "a"): (None, None), (2025, 1, "a"): (100, 0.25), (2025, 3, "a"): (None, None),
                     (2025, 4, "a"): (50, None), (2025, 1, None): (None, None), (2025, 2, None): (0, None)}
