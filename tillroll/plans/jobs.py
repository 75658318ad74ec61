"""Runnable jobs: each takes a session and a source folder of raw tables.

A job reads the raw Parquet tables of ``source_dir``, builds what it needs
lazily, publishes tables where its purpose is a table, and returns the result
as a DataFrame.  Jobs that publish write under the session's warehouse folder
(``tillroll.warehouse.dir``, else a folder in ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar
from tillroll.functions.values import column_value_list, column_values
from tillroll.operators import quality
from tillroll.operators.profile import profile_columns
from tillroll.plans import audits, build_diff, catalog, customer_history, marts, models, orders_current, reports
from tillroll.plans.customer_forecast import customer_order_forecast
from tillroll.plans.demand_forecast import demand_forecast
from tillroll.plans.identities import customer_identities
from tillroll.plans.incremental import yearly_loads
from tillroll.plans.quality_report import quality_report
from tillroll.plans.refresh import (MART_TAGS, Staged, default_run_ts, mart_frames,
                                    publish_mart, refresh_from, source_warehouse, stage)
from tillroll.plans.returns import order_net_sales
from tillroll.plans.sales_cube import sales_cube
from tillroll.session import cut_lineage, fresh_path, release_scratch, scratch_mark
from tillroll.sources.tables import RawTables, publish_table, read_raw, read_table


# Last day that the demand forecast knows: four whole weeks before the sample data ends.
FORECAST_FROM = date(2026, 3, 28)
# Last day that the forecast per customer knows: 90 days before the sample data ends.
CUSTOMERS_FORECAST_FROM = date(2026, 1, 25)


class Run:
    """The inputs of one job run: raw tables, staged models and the clock."""

    def __init__(self, spark: SparkSession, source_dir: str, run_ts: datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = read_raw(spark, source_dir)
        self.staged: Staged = stage(self.raw)
        self._run_ts = run_ts

    @property
    def run_ts(self) -> datetime:
        if self._run_ts is None:
            self._run_ts = default_run_ts(self.spark)
        return self._run_ts

    @property
    def as_of(self):
        return self.run_ts.date()

    def dim(self) -> DataFrame:
        return marts.gold_dim_customers(self.staged.customers, self.staged.orders, self.run_ts)

    def fact(self) -> DataFrame:
        return marts.gold_fact_sales(self.staged.orders, self.staged.products, self.run_ts)

    def fact_rows(self) -> DataFrame:
        """The fact without its key, for reports that do not use the key."""
        return marts.fact_rows(self.staged.orders, self.staged.products, self.run_ts)

    def dim_rows(self) -> DataFrame:
        """The dimension without its key, for reports that do not use the key."""
        return marts.dim_rows(self.staged.customers, self.staged.orders, self.run_ts)

    def summary(self) -> DataFrame:
        """The daily summary as an input of other reports (not sorted)."""
        return marts.gold_summary_daily_sales(self.staged.orders, self.run_ts, ordered=False)

    def history(self) -> DataFrame:
        s = self.staged
        return models.customer_order_history(s.customers, s.orders, s.products)

    def metrics(self) -> DataFrame:
        return models.order_metrics(self.staged.orders, self.staged.products)

    def warehouse(self) -> str:
        return source_warehouse(self.spark, self.source_dir)


# Staging and intermediate models ----------------------------------------------------------

def stage_customers_job(spark, source_dir):
    """Newest raw customer row per e-mail, published as the stg_customers view."""
    Run(spark, source_dir).staged.customers.createOrReplaceTempView("stg_customers")
    return spark.table("stg_customers")


def stage_orders_job(spark, source_dir):
    """Orders with id, customer and date, plus the discounted amount (stg_orders view)."""
    Run(spark, source_dir).staged.orders.createOrReplaceTempView("stg_orders")
    return spark.table("stg_orders")


def stage_products_job(spark, source_dir):
    """Products without negative prices, with gross margin filled (stg_products view)."""
    Run(spark, source_dir).staged.products.createOrReplaceTempView("stg_products")
    return spark.table("stg_products")


def customer_order_history_job(spark, source_dir):
    """Every kept customer with each order, its product and a recency rank."""
    return Run(spark, source_dir).history()


def order_metrics_job(spark, source_dir):
    """Each staged order with product attributes, implied profit and value tier."""
    return Run(spark, source_dir).metrics()


# Marts -----------------------------------------------------------------------------------

def _published_mart(spark, source_dir, name):
    run = Run(spark, source_dir)
    mark = scratch_mark()
    try:
        df = mart_frames(run.staged, run.run_ts)[name]()
        return publish_mart(name, df, run.warehouse())
    finally:
        release_scratch(spark, mark)


def dim_customers_job(spark, source_dir):
    """Customer dimension, rebuilt in full and published."""
    return _published_mart(spark, source_dir, "gold_dim_customers")


def fact_sales_job(spark, source_dir):
    """Sales fact, rebuilt in full and published partitioned by sales_year."""
    return _published_mart(spark, source_dir, "gold_fact_sales")


def daily_sales_summary_job(spark, source_dir):
    """Daily sales summary, rebuilt in full and published; newest day first."""
    table = _published_mart(spark, source_dir, "gold_summary_daily_sales")
    return table.orderBy(F.col("sales_date").desc())


def product_performance_job(spark, source_dir):
    """Per-product performance, rebuilt in full and published."""
    return _published_mart(spark, source_dir, "gold_product_performance")


def refresh_marts_job(spark, source_dir):
    """Stage the raw tables and rebuild all four marts for one run clock."""
    return refresh_from(spark, source_dir)


def refresh_by_tag_job(spark, source_dir):
    """Rebuild the marts of each tag in turn, each into its own warehouse folder."""
    out, run_ts, built = None, default_run_ts(spark), {}
    for tag in ("gold", "daily", "summary"):
        root = source_warehouse(spark, source_dir) + f"/tag-{tag}"
        counts = refresh_from(spark, source_dir, root, run_ts, tag, built).select(
            F.lit(tag).alias("tag"), "table_name", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


# Reports ---------------------------------------------------------------------------------

def monthly_category_sales_job(spark, source_dir):
    """Monthly revenue, orders and units per category from the sales fact."""
    return reports.monthly_category_sales(Run(spark, source_dir).fact_rows())


def category_revenue_growth_job(spark, source_dir):
    """Revenue growth per product category from one month to the next."""
    return reports.category_revenue_growth(monthly_category_sales_job(spark, source_dir))


def category_profit_job(spark, source_dir):
    """Revenue and implied profit per product category."""
    return reports.category_profit(Run(spark, source_dir).metrics())


def value_tier_daily_job(spark, source_dir):
    """Orders and revenue per day and order value tier."""
    return reports.value_tier_daily(Run(spark, source_dir).metrics())


def segment_summary_job(spark, source_dir):
    """Customers, orders and lifetime value per customer segment."""
    return reports.segment_summary(Run(spark, source_dir).dim_rows())


def state_city_sales_job(spark, source_dir):
    """Customers, orders and lifetime value per state and city."""
    return reports.state_city_sales(Run(spark, source_dir).dim_rows())


def weekday_sales_job(spark, source_dir):
    """Sales by day of the week, Sunday 0 to Saturday 6."""
    return reports.weekday_sales(Run(spark, source_dir).fact_rows())


def quarterly_sales_job(spark, source_dir):
    """Revenue, orders and buyers per calendar quarter."""
    return reports.quarterly_sales(Run(spark, source_dir).fact_rows())


def top_customers_by_value_job(spark, source_dir):
    """The 100 customers with the highest lifetime value."""
    return reports.top_customers_by_value(Run(spark, source_dir).dim())


def top_products_per_category_job(spark, source_dir):
    """The five best-selling product names by revenue in each category."""
    return reports.top_products_per_category(Run(spark, source_dir).fact_rows())


def latest_order_per_customer_job(spark, source_dir):
    """Each kept customer's most recent order with its product attributes."""
    return reports.latest_order_per_customer(Run(spark, source_dir).history())


def invalid_segments_job(spark, source_dir):
    """Customer dimension rows whose segment is not one of the four labels."""
    return quality.invalid_segments(Run(spark, source_dir).dim())


def stale_daily_sales_job(spark, source_dir):
    """Daily summary rows older than the two-day freshness threshold."""
    run = Run(spark, source_dir)
    return reports.stale_daily_sales(run.summary(), run.as_of)


def sales_freshness_job(spark, source_dir):
    """Whether the daily summary holds data from the last two days."""
    run = Run(spark, source_dir)
    return quality.freshness(run.summary(), "sales_date", run.as_of)


def profile_raw_tables_job(spark, source_dir):
    """Rows, NULLs and distinct values per column of the raw tables."""
    out = None
    for name in ("raw_customers", "raw_products", "raw_orders", "landing_files"):
        prof = profile_columns(read_table(spark, source_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def order_hash_keys_job(spark, source_dir):
    """MD5 surrogate key per staged order."""
    return reports.order_hash_keys(Run(spark, source_dir).staged.orders)


def category_values_job(spark, source_dir):
    """Distinct staged product categories, NULL included."""
    return column_values(Run(spark, source_dir).staged.products, "category")


def category_value_list_job(spark, source_dir):
    """The distinct staged categories as one comma-separated list."""
    return column_value_list(Run(spark, source_dir).staged.products, "category")


def daily_sales_calendar_job(spark, source_dir):
    """Every day of the reporting period with its sales, zero-filled."""
    run = Run(spark, source_dir)
    return reports.daily_sales_calendar(spark, run.summary(), calendar.PERIOD_START,
                                        calendar.PERIOD_END)


def late_arrivals_job(spark, source_dir):
    """Per order date, raw orders loaded more than two days late."""
    return audits.late_arrivals(Run(spark, source_dir).raw.orders)


def customer_dedup_losses_job(spark, source_dir):
    """Raw customers lost to e-mail dedup, their survivor and orphaned orders."""
    run = Run(spark, source_dir)
    return audits.customer_dedup_losses(run.raw.customers, run.staged.customers,
                                        run.staged.orders)


def unattributed_revenue_job(spark, source_dir):
    """Per day, staged revenue whose customer is not in the dimension."""
    run = Run(spark, source_dir)
    return audits.unattributed_revenue(run.staged.orders, run.staged.customers)


def revenue_reconciliation_job(spark, source_dir):
    """Revenue across staged orders, fact, summary and dimension in one row."""
    run = Run(spark, source_dir)
    return reports.revenue_reconciliation(run.staged.orders, run.fact_rows(), run.summary(),
                                          run.dim_rows())


def load_volume_by_file_job(spark, source_dir):
    """Rows, orders, date range and load times per landed source file."""
    return audits.load_volume_by_file(Run(spark, source_dir).raw.orders)


def discount_impact_monthly_job(spark, source_dir):
    """Gross, net and discount given per month of order date."""
    return reports.discount_impact_monthly(Run(spark, source_dir).staged.orders)


def customer_cohorts_job(spark, source_dir):
    """Monthly retention of kept customers by month of first order."""
    run = Run(spark, source_dir)
    return reports.customer_cohorts(run.staged.customers, run.staged.orders)


def running_revenue_job(spark, source_dir):
    """Cumulative revenue by day across the whole history."""
    return reports.running_revenue(Run(spark, source_dir).summary())


def category_affinity_job(spark, source_dir):
    """For each pair of categories, customers who bought from both."""
    run = Run(spark, source_dir)
    return reports.category_affinity(run.staged.orders, run.staged.products)


def rfm_scores_job(spark, source_dir):
    """Recency, frequency and monetary scores 1..5 for ordering customers."""
    return reports.rfm_scores(Run(spark, source_dir).dim())


def new_customers_monthly_job(spark, source_dir):
    """Kept customers by month of sign-up."""
    return reports.new_customers_monthly(Run(spark, source_dir).staged.customers)


def customer_360_job(spark, source_dir):
    """One profile row per customer: dimension figures, favourite category, latest order."""
    run = Run(spark, source_dir)
    return reports.customer_360(run.dim(), run.history())


def approx_daily_unique_customers_job(spark, source_dir):
    """Approximate distinct buyers per day (HLL sketches)."""
    return reports.approx_daily_unique_customers(Run(spark, source_dir).staged.orders)


def approx_order_value_quantiles_job(spark, source_dir):
    """Approximate median and 90th percentile of order value per day."""
    return reports.approx_order_value_quantiles(Run(spark, source_dir).staged.orders)


def order_corrections_audit_job(spark, source_dir):
    """Orders re-sent with a different amount: loads, first and last amounts."""
    return audits.order_corrections_audit(Run(spark, source_dir).raw.orders)


def product_return_candidates_job(spark, source_dir):
    """Orders per product re-sent with a lower amount within a week, which may be returns."""
    return audits.product_return_candidates(Run(spark, source_dir).raw.orders)


def point_in_time_sales_job(spark, source_dir):
    """Sales with the product attributes that were valid on the order date."""
    run = Run(spark, source_dir)
    return reports.point_in_time_sales(run.staged.orders, run.raw.products)


# Quality checks --------------------------------------------------------------------------

def null_order_ids_job(spark, source_dir):
    """Raw order rows without an order id."""
    return quality.not_null(Run(spark, source_dir).raw.orders, "order_id")


def duplicate_order_ids_job(spark, source_dir):
    """Order ids on more than one raw order row, with counts."""
    return quality.unique(Run(spark, source_dir).raw.orders, "order_id")


def duplicate_emails_job(spark, source_dir):
    """E-mails on more than one raw customer row, with counts."""
    return quality.unique(Run(spark, source_dir).raw.customers, "email")


def duplicate_customer_ids_job(spark, source_dir):
    """Customer ids on more than one raw customer row, with counts."""
    return quality.unique(Run(spark, source_dir).raw.customers, "customer_id")


def duplicate_product_ids_job(spark, source_dir):
    """Product ids on more than one raw product row, with counts."""
    return quality.unique(Run(spark, source_dir).raw.products, "product_id")


def orphan_orders_job(spark, source_dir):
    """Raw orders whose customer id matches no raw customer."""
    raw = Run(spark, source_dir).raw
    return quality.relationships(raw.orders, "customer_id", raw.customers, "customer_id")


def negative_amounts_job(spark, source_dir):
    """Raw order rows with an amount below zero."""
    return quality.accepted_range(Run(spark, source_dir).raw.orders, "amount", min_value=0)


def negative_prices_job(spark, source_dir):
    """Raw product rows with a price below zero."""
    return quality.accepted_range(Run(spark, source_dir).raw.products, "price", min_value=0)


def negative_sales_job(spark, source_dir):
    """Sales fact rows with a negative sale amount."""
    return quality.negative_sales(Run(spark, source_dir).fact())


def null_key_rows_job(spark, source_dir):
    """Raw order rows with a NULL order id, customer id or order date."""
    return quality.no_nulls_in_key_columns(Run(spark, source_dir).raw.orders,
                                           ["order_id", "customer_id", "order_date"])


def quality_report_job(spark, source_dir):
    """Rebuild the marts, run the 33 declared checks and publish the report."""
    run = Run(spark, source_dir)
    root = run.warehouse()
    refresh_from(spark, source_dir, root, run.run_ts)
    tables = {
        "raw_customers": run.raw.customers, "raw_products": run.raw.products,
        "raw_orders": run.raw.orders, "stg_customers": run.staged.customers,
        "stg_products": run.staged.products, "stg_orders": run.staged.orders,
    }
    for name in MART_TAGS:
        tables[name] = spark.read.parquet(f"{root}/{name}")
    report = quality_report(spark, tables, run.as_of)
    return publish_table(report, f"{root}/quality_report", name="quality_report")


def quarantine_raw_orders_job(spark, source_dir):
    """Split raw orders into clean and quarantined tables; return the quarantine."""
    run = Run(spark, source_dir)
    root = run.warehouse()
    mark = scratch_mark()
    try:
        tagged = cut_lineage(audits.order_reasons(run.raw.orders, run.raw.customers),
                             "quarantine")
        publish_table(tagged.where(F.size("reasons") == 0).drop("reasons"),
                      f"{root}/orders_clean")
        return publish_table(tagged.where(F.size("reasons") > 0), f"{root}/orders_quarantine")
    finally:
        release_scratch(spark, mark)


def merge_order_corrections_job(spark, source_dir):
    """Merge the raw order loads into one current orders table by order id."""
    return orders_current.replay_loads(Run(spark, source_dir).raw.orders, fresh_path(spark, "orders-current"))


def publish_mart_catalog_job(spark, source_dir):
    """Publish the marts as catalog tables; list their columns and sizes as another session finds them."""
    run = Run(spark, source_dir)
    names = catalog.publish_marts(spark, run.raw, run.warehouse() + "/catalog", run.run_ts)
    return catalog.describe_tables(spark.newSession(), names)


def loaded_before(raw: RawTables, moment: datetime) -> RawTables:
    """The raw tables as they were before ``moment``."""
    early = F.col("_ingested_at") < F.lit(moment).cast("timestamp_ntz")
    return RawTables(raw.customers.where(early), raw.products.where(early), raw.orders.where(early))


def publish_checked_marts_job(spark, source_dir, earlier=datetime(2026, 3, 1)):
    """Publish the marts as of an earlier day, then today's where they pass their checks."""
    run = Run(spark, source_dir)
    root, namespace = run.warehouse() + "/checked", "checked_marts"
    catalog.publish_marts(spark, loaded_before(run.raw, earlier), root, earlier, namespace)
    return catalog.publish_checked_marts(spark, run.raw, root, run.run_ts, namespace)


def compare_mart_builds_job(spark, source_dir, earlier=datetime(2026, 4, 1)):
    """Mart rows that the loads since an earlier day kept, removed and added."""
    run = Run(spark, source_dir)
    old = build_diff.unkeyed_marts(stage(loaded_before(run.raw, earlier)), run.run_ts)
    return build_diff.compare_builds(old, build_diff.unkeyed_marts(run.staged, run.run_ts),
                                     run.warehouse() + "/changes")


# Further audits -------------------------------------------------------------------------

def email_variants_job(spark, source_dir):
    """E-mails differing only in case or spaces, which exact dedup keeps apart."""
    return audits.email_variants(Run(spark, source_dir).raw.customers)


def product_price_changes_job(spark, source_dir):
    """Products re-exported with another price: loads, first and last price."""
    return audits.product_price_changes(Run(spark, source_dir).raw.products)


def late_revenue_share_job(spark, source_dir):
    """Per order month, the share of staged revenue that loaded late."""
    return audits.late_revenue_share(Run(spark, source_dir).staged.orders)


def customer_reactivations_job(spark, source_dir):
    """Kept customers returning after more than 90 days without an order."""
    run = Run(spark, source_dir)
    return reports.customer_reactivations(run.staged.customers, run.staged.orders)


def order_net_sales_job(spark, source_dir):
    """What each order brought in after corrections and refunds."""
    return order_net_sales(Run(spark, source_dir).raw.orders, read_table(spark, source_dir, "raw_returns"))


def basket_size_distribution_job(spark, source_dir):
    """Per order month, order rows by quantity and their share of the month."""
    return reports.basket_size_distribution(Run(spark, source_dir).staged.orders)


# History, identities and forecasts ------------------------------------------------------

def snapshot_customers_job(spark, source_dir):
    """Every version of each customer's master data with the period it was valid."""
    table = fresh_path(spark, "customer-versions")
    out = spark.createDataFrame([], customer_history.VERSION)
    for load in yearly_loads(Run(spark, source_dir).raw.customers):
        out = customer_history.merge_snapshot(spark, load, table)
    return out


def customer_identities_job(spark, source_dir):
    """Customer records of one person together, with the orders of all their ids."""
    run = Run(spark, source_dir)
    return customer_identities(run.raw.customers, run.staged.orders)


def sales_cube_job(spark, source_dir):
    """Sales by period, category and state with every subtotal and distinct buyers."""
    run = Run(spark, source_dir)
    return sales_cube(run.fact_rows(), run.dim_rows())


def category_demand_forecast_job(spark, source_dir):
    """Daily orders per category, forecast four weeks ahead and set against what was ordered."""
    return demand_forecast(Run(spark, source_dir).fact_rows(), FORECAST_FROM)


def customer_order_forecast_job(spark, source_dir):
    """Orders each customer will place in the next 90 days, beside what they placed."""
    run = Run(spark, source_dir)
    return customer_order_forecast(run.staged.orders, run.raw.customers, CUSTOMERS_FORECAST_FROM)
