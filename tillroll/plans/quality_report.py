"""The declared data-quality suite as one report: one row per check.

Row-level checks of a table are folded into one aggregation over one scan;
key checks (unique, relationships, accepted values) aggregate with map-side
combining.  The result is small (one row per check) and is written as a table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import SEGMENT_LABELS, as_of_literal
from tillroll.operators.quality import relationships, unique


def _row_checks(df: DataFrame, table: str, checks) -> DataFrame:
    """``checks``: (column, check_name, violation Column) counted in one pass."""
    aggs = [F.count_if(cond).alias(f"__c{i}") for i, (_, _, cond) in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(name).alias("check_name"),
                 F.col(f"__c{i}").alias("failures"))
        for i, (col, name, _) in enumerate(checks)]))
    return wide.select(F.lit(table).alias("table_name"), rows)


def nn(column: str):
    return F.col(column).isNull()


def neg(column: str):
    return F.col(column) < 0


def _count_check(violations: DataFrame, table: str, column: str, name: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(name).alias("check_name"), "failures")


def quality_report(spark: SparkSession, tables: dict[str, DataFrame], as_of: date,
                   freshness_days: int = 2) -> DataFrame:
    """Failures and a verdict for each of the 33 declared checks.

    ``tables`` maps raw_customers, raw_products, raw_orders, stg_customers,
    stg_products, stg_orders, gold_dim_customers, gold_fact_sales,
    gold_summary_daily_sales and gold_product_performance to DataFrames.
    """
    t = tables
    parts = [
        _row_checks(t["raw_customers"], "raw_customers", [
            ("customer_id", "not_null", nn("customer_id"))]),
        _row_checks(t["raw_products"], "raw_products", [
            ("product_id", "not_null", nn("product_id")),
            ("price", "not_null", nn("price")),
            ("price", "accepted_range", neg("price"))]),
        _row_checks(t["raw_orders"], "raw_orders", [
            ("order_id", "not_null", nn("order_id")),
            ("amount", "not_null", nn("amount")),
            ("amount", "accepted_range", neg("amount"))]),
        _row_checks(t["stg_customers"], "stg_customers", [
            ("id", "not_null", nn("id")), ("name", "not_null", nn("name"))]),
        _row_checks(t["stg_products"], "stg_products", [
            ("product_id", "not_null", nn("product_id")),
            ("price", "accepted_range", neg("price"))]),
        _row_checks(t["stg_orders"], "stg_orders", [("order_id", "not_null", nn("order_id"))]),
        _row_checks(t["gold_dim_customers"], "gold_dim_customers", [
            ("customer_key", "not_null", nn("customer_key")),
            ("customer_segment", "customer_segment_values",
             F.col("customer_segment").isNotNull()
             & ~F.col("customer_segment").isin(SEGMENT_LABELS))]),
        _row_checks(t["gold_fact_sales"], "gold_fact_sales", [
            ("sales_key", "not_null", nn("sales_key")),
            ("sale_amount", "sales_amount_positive", neg("sale_amount"))]),
        _row_checks(t["gold_summary_daily_sales"], "gold_summary_daily_sales", [
            ("sales_date", "not_null", nn("sales_date"))]),
        _row_checks(t["gold_product_performance"], "gold_product_performance", [
            ("product_id", "not_null", nn("product_id"))]),
    ]
    for table, column in [("raw_customers", "customer_id"), ("raw_customers", "email"),
                          ("raw_products", "product_id"), ("raw_orders", "order_id"),
                          ("stg_customers", "id"), ("stg_customers", "email"),
                          ("stg_products", "product_id"), ("stg_orders", "order_id"),
                          ("gold_dim_customers", "customer_key"),
                          ("gold_fact_sales", "sales_key"),
                          ("gold_summary_daily_sales", "sales_date"),
                          ("gold_product_performance", "product_id")]:
        parts.append(_count_check(unique(t[table], column), table, column, "unique"))
    parts.append(_count_check(
        relationships(t["raw_orders"], "customer_id", t["raw_customers"], "customer_id"),
        "raw_orders", "customer_id", "relationships"))
    segments = (t["gold_dim_customers"]
                .where(F.col("customer_segment").isNotNull()
                       & ~F.col("customer_segment").isin(SEGMENT_LABELS))
                .select("customer_segment").distinct())
    parts.append(_count_check(segments, "gold_dim_customers", "customer_segment",
                              "accepted_values"))
    newest = F.max("sales_date")
    stale = F.when(newest.isNull() | (newest < F.date_sub(as_of_literal(as_of), freshness_days)),
                   F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    parts.append(t["gold_summary_daily_sales"].agg(stale.alias("failures")).select(
        F.lit("gold_summary_daily_sales").alias("table_name"),
        F.lit("sales_date").alias("column_name"),
        F.lit("daily_sales_freshness").alias("check_name"), "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("table_name", "column_name", "check_name",
                         F.col("failures").cast("bigint").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))
