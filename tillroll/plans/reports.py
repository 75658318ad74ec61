"""Analytics reports over the staged models and marts.

Every report is a function of DataFrames.  Measures are aggregated before any
join, and rankings use the skew-safe operators in ``tillroll.operators``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_spine
from tillroll.functions.expressions import as_of_literal, mean, profit, surrogate_key
from tillroll.operators.aggregate import aggregate_with_distinct
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.sequence import with_group_row_number, with_rank
from tillroll.operators.topk import top_k, top_k_per_group


def monthly_category_sales(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per (year, month, category)."""
    return fact.groupBy("sales_year", "sales_month", "category").agg(
        F.count_distinct("sales_id").alias("orders"),
        F.sum("sale_amount").alias("revenue"),
        F.sum("quantity").alias("units"))


def category_profit(metrics: DataFrame) -> DataFrame:
    """Rows, revenue and implied profit per category; margin over rows with a profit."""
    fa = F.col("final_amount")
    base = F.sum(F.when(F.col("profit").isNotNull(), fa))
    profit_sum = F.sum("profit")
    return metrics.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(fa).alias("revenue"),
        profit_sum.alias("total_profit"),
        F.when(base != 0, profit_sum / base.cast("double")).alias("profit_margin"))


def value_tier_daily(metrics: DataFrame) -> DataFrame:
    """Rows, distinct orders and revenue per day and order value tier."""
    return metrics.groupBy("order_date", "order_value_segment").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("final_amount").alias("revenue"))


def segment_summary(dim: DataFrame) -> DataFrame:
    """Customers, orders and lifetime value per customer segment."""
    return dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_orders").alias("orders"),
        F.sum("lifetime_value").cast("decimal(38,6)").alias("lifetime_value"),
        mean("lifetime_value").alias("avg_lifetime_value"))


def state_city_sales(dim: DataFrame) -> DataFrame:
    """Customers, active customers, orders and lifetime value per (state, city)."""
    return dim.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_orders") > 0).alias("active_customers"),
        F.sum("total_orders").alias("orders"),
        F.sum("lifetime_value").cast("decimal(38,6)").alias("lifetime_value"))


def weekday_sales(fact: DataFrame) -> DataFrame:
    """Fact rows, revenue and mean sale per day of week (Sunday 0)."""
    return fact.groupBy("sales_dayofweek").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("sale_amount").alias("revenue"),
        mean("sale_amount").alias("avg_sale"))


def quarterly_sales(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and buyers per calendar quarter."""
    out = aggregate_with_distinct(fact, ["sales_year", "sales_quarter"],
                                  [F.sum("sale_amount").alias("revenue")],
                                  {"orders": "sales_id", "customers": "customer_id"})
    return out.select("sales_year", "sales_quarter", "orders", "customers", "revenue")


def top_customers_by_value(dim: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value (ties by key)."""
    ranked = top_k(dim.where(F.col("lifetime_value").isNotNull()),
                   [F.col("lifetime_value").desc(), F.col("customer_key").asc()], k,
                   "value_rank")
    return ranked.select(F.col("value_rank").cast("int"), "customer_key", "customer_id",
                         "customer_name", "total_orders", "lifetime_value", "customer_segment")


def top_products_per_category(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the most revenue in each category.

    Revenue is aggregated per (category, product) first; the top-k window then
    runs over one row per product, pre-limited map-side.
    """
    revenue = (fact.where(F.col("product_name").isNotNull())
                   .groupBy("category", "product_name")
                   .agg(F.sum("sale_amount").alias("revenue"))
                   .where(F.col("revenue").isNotNull()))
    ranked = top_k_per_group(revenue, ["category"],
                             [F.col("revenue").desc(), F.col("product_name").asc()], k,
                             "product_rank")
    return ranked.select("category", F.col("product_rank").cast("int"), "product_name",
                         "revenue")


def latest_order_per_customer(history: DataFrame) -> DataFrame:
    """Each customer's rank-1 history row that has an order."""
    return (history.where((F.col("recency_rank") == 1) & F.col("order_id").isNotNull())
                   .drop("recency_rank"))


def order_hash_keys(orders: DataFrame) -> DataFrame:
    """MD5 surrogate key of (order_id, customer_id, order_date) per staged row."""
    return orders.select("order_id", "customer_id", "order_date",
                         surrogate_key("order_id", "customer_id", "order_date")
                         .alias("hash_key"))


def daily_sales_calendar(spark: SparkSession, summary: DataFrame, start: date,
                         end: date) -> DataFrame:
    """Every day from ``start`` to ``end`` (excluded), zero-filled without sales.

    The spine is one row per day; the summary is one row per day, so the
    join is bounded by the calendar, not by the order volume.
    """
    spine = date_spine(spark, start, end).withColumnRenamed("date_day", "sales_date")
    s = summary.select("sales_date", "total_transactions", "unique_customers", "total_revenue",
                       "total_quantity_sold", F.lit(True).alias("__has"))
    joined = spine.join(s, "sales_date", "left")
    zero_money = F.lit(0).cast("decimal(35,6)")
    return joined.select(
        "sales_date",
        F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        F.when(F.col("__has").isNull(), zero_money).otherwise(F.col("total_revenue"))
         .cast("decimal(35,6)").alias("total_revenue"),
        F.when(F.col("__has").isNull(), F.lit(0)).otherwise(F.col("total_quantity_sold"))
         .cast("bigint").alias("total_quantity_sold"),
        F.col("__has").isNotNull().alias("has_sales"))


def discount_impact_monthly(orders: DataFrame) -> DataFrame:
    """Gross amount, net amount and discount given per month of order date."""
    rows = orders.where(F.col("amount").isNotNull())
    gross = F.sum("amount")
    net = F.sum("final_amount")
    return rows.groupBy(F.year("order_date").alias("order_year"),
                        F.month("order_date").alias("order_month")).agg(
        gross.alias("gross"), net.alias("net"), (gross - net).alias("discount_given"),
        F.count_if(F.col("final_amount") != F.col("amount")).alias("discounted_rows"))


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly retention of kept customers by month of first order.

    Orders are reduced to distinct (customer, month) pairs before anything
    else, so a customer's volume never matters, only their active months.
    """
    kept = customers.select(F.col("id").alias("customer_id"))
    months = (orders.select("customer_id", F.trunc("order_date", "month").alias("active_month"))
                    .distinct().join(kept, "customer_id", "left_semi"))
    cohorts = months.groupBy("customer_id").agg(F.min("active_month").alias("cohort_month"))
    activity = months.join(cohorts, "customer_id").select(
        "cohort_month",
        F.months_between("active_month", "cohort_month").cast("int").alias("months_since"),
        "customer_id")
    counts = activity.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size")


def running_revenue(summary: DataFrame) -> DataFrame:
    """Cumulative revenue by day.

    The input has one row per calendar day, so the ordered window runs over
    a table bounded by the length of the history, not by order volume.
    """
    w = Window.orderBy("sales_date").rowsBetween(Window.unboundedPreceding, 0)
    return summary.select(
        "sales_date", F.col("total_revenue").alias("daily_revenue"),
        F.coalesce(F.sum("total_revenue").over(w), F.lit(0))
         .cast("decimal(38,6)").alias("cumulative_revenue"))


def category_affinity(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Customers who bought from both categories of each pair.

    Each customer is reduced to the set of categories they bought from, and
    customers are counted per distinct set before any pairing.  Pairs are
    then generated once per distinct set (bounded by categories squared),
    weighted by how many customers share that set - never per customer and
    never across customers.
    """
    bought = (orders.select("customer_id", "product_id")
                    .join(products.where(F.col("category").isNotNull())
                                  .select("product_id", "category"), "product_id")
                    .select("customer_id", "category").distinct())
    baskets = bought.groupBy("customer_id").agg(
        F.array_sort(F.collect_list("category")).alias("cats"))
    shapes = baskets.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    pairs = shapes.select(
        "n", F.explode(F.flatten(F.transform(
            "cats", lambda a, i: F.transform(
                F.slice("cats", i + 2, F.greatest(F.size("cats") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))))))
        .alias("pair"))
    return pairs.groupBy(F.col("pair.category_a").alias("category_a"),
                         F.col("pair.category_b").alias("category_b")).agg(
        F.sum("n").alias("customers"))


def rfm_scores(dim: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1..5, higher better).

    Ranks are computed with the distributed rank operator (no single-task
    window); ``score = 1 + floor(5 * (rank - 1) / n)``.
    """
    base = dim.where((F.col("total_orders") > 0) & F.col("lifetime_value").isNotNull()).select(
        "customer_key", "days_since_last_order", "total_orders", "lifetime_value")
    n = base.count()
    r = with_rank(base, ["days_since_last_order"], ["customer_key"], True, "r_rank")
    f = with_rank(base.select("customer_key", "total_orders"), ["total_orders"],
                  ["customer_key"], False, "f_rank")
    m = with_rank(base.select("customer_key", "lifetime_value"), ["lifetime_value"],
                  ["customer_key"], False, "m_rank")

    def score(rank):
        return (F.floor(F.lit(5) * (F.col(rank) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    joined = (r.select("customer_key", "r_rank")
               .join(f.select("customer_key", "f_rank"), "customer_key")
               .join(m.select("customer_key", "m_rank"), "customer_key"))
    scored = joined.select("customer_key", score("r_rank").alias("r_score"),
                           score("f_rank").alias("f_score"), score("m_rank").alias("m_score"))
    return scored.withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                             F.col("f_score").cast("string"),
                                             F.col("m_score").cast("string")))


def new_customers_monthly(customers: DataFrame) -> DataFrame:
    """Kept customers by month of sign-up; unknown sign-up is its own row."""
    return customers.groupBy(F.trunc("created_at", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count("email").alias("with_email"))


def customer_360(dim: DataFrame, history: DataFrame) -> DataFrame:
    """Dimension figures plus favourite category and latest order per customer.

    The favourite category comes from per-(customer, category) counts, so the
    wholesale account's history is counted map-side, then top-1 per customer.
    """
    cat_counts = (history.where(F.col("category").isNotNull())
                         .groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n")))
    favourite = latest_per_key(cat_counts, ["customer_id"],
                               [F.col("n").desc(), F.col("category").asc()]).select(
        "customer_id", F.col("category").alias("favourite_category"))
    latest = (history.where(F.col("recency_rank") == 1)
                     .select("customer_id", F.col("order_id").alias("latest_order_id")))
    return (dim.select("customer_key", "customer_id", "customer_name", "customer_segment",
                       "lifetime_value", "last_order_date")
               .join(favourite, "customer_id", "left")
               .join(latest, "customer_id", "left")
               .select("customer_key", "customer_id", "customer_name", "customer_segment",
                       "lifetime_value", "last_order_date", "favourite_category",
                       "latest_order_id"))


def approx_daily_unique_customers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and approximate distinct buyers per day.

    HLL sketches merge map-side, so a busy day never gathers its customer
    ids.  A sketch counts small sets exactly, and ``lg_config_k=14`` gives
    about 0.8% relative error on large ones.
    """
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
         .cast("bigint").alias("approx_customers"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of final_amount per day.

    ``percentile_approx`` keeps a mergeable summary per task (rank error at
    most n/accuracy) and returns values that occur in the data.
    """
    rows = orders.where(F.col("final_amount").isNotNull())
    q = F.percentile_approx("final_amount", [0.5, 0.9], accuracy)
    return rows.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("__q")).select(
        "order_date", "n_values", F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"))


def revenue_reconciliation(orders: DataFrame, fact: DataFrame, summary: DataFrame,
                           dim: DataFrame) -> DataFrame:
    """One row comparing revenue across staged orders, fact, summary and dimension.

    Each input is summed separately; the four totals are stacked and folded
    into one row (no join between the inputs).
    """
    money = "decimal(38,6)"
    totals = (orders.select(F.lit("staged").alias("k"), F.col("final_amount").cast(money).alias("v"))
              .unionByName(fact.select(F.lit("fact").alias("k"), F.col("sale_amount").cast(money).alias("v")))
              .unionByName(summary.select(F.lit("summary").alias("k"), F.col("total_revenue").cast(money).alias("v")))
              .unionByName(dim.select(F.lit("dimension").alias("k"), F.col("lifetime_value").cast(money).alias("v"))))

    def total(key):
        return F.coalesce(F.sum(F.when(F.col("k") == key, F.col("v"))),
                          F.lit(0).cast(money)).cast(money)

    return totals.agg(
        total("staged").alias("staged_revenue"), total("fact").alias("fact_revenue"),
        total("summary").alias("summary_revenue"), total("dimension").alias("dimension_revenue"),
        (total("staged") - total("dimension")).cast(money).alias("unattributed"))


def stale_daily_sales(summary: DataFrame, as_of: date, days: int = 2) -> DataFrame:
    """Summary rows older than the freshness threshold."""
    return (summary.where(F.col("sales_date") < F.date_sub(as_of_literal(as_of), days))
                   .select("sales_date", "total_revenue"))


def customer_reactivations(customers: DataFrame, orders: DataFrame,
                           min_gap_days: int = 90) -> DataFrame:
    """Kept customers returning after more than ``min_gap_days`` without orders.

    Each customer's distinct order dates are numbered in order with the
    skew-safe per-group numbering, and each date is joined to the previous
    one on (customer, number - 1): an equi-join on two keys, so even the
    wholesale account's dates spread over many tasks (a ``lag`` window would
    put them all in one).
    """
    kept = customers.select(F.col("id").alias("customer_id"))
    days = orders.select("customer_id", "order_date").distinct().join(kept, "customer_id", "left_semi")
    numbered = with_group_row_number(days, ["customer_id"], ["order_date"], "n")
    previous = numbered.select("customer_id", (F.col("n") + 1).alias("n"),
                               F.col("order_date").alias("previous_order_date"))
    gaps = numbered.join(previous, ["customer_id", "n"]).select(
        "customer_id", "previous_order_date", "order_date",
        F.datediff("order_date", "previous_order_date").alias("gap_days"))
    return gaps.where(F.col("gap_days") > min_gap_days)


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """Per order month, how many order rows carry each quantity, and their share.

    Counted per (month, quantity) first; the monthly totals come from that
    small table, so no group of orders is ever gathered.
    """
    counts = (orders.where(F.col("quantity").isNotNull())
                    .groupBy(F.trunc("order_date", "month").alias("order_month"), "quantity")
                    .agg(F.count(F.lit(1)).alias("order_rows")))
    totals = counts.groupBy("order_month").agg(F.sum("order_rows").alias("__total"))
    return counts.join(totals, "order_month").select(
        "order_month", "quantity", "order_rows",
        (F.col("order_rows") / F.col("__total")).alias("share"))


def category_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Monthly category revenue beside the month before, and the growth ratio.

    A month without sales leaves the next one without a previous revenue.  The
    input has one row per category and month, so each window is short.
    """
    month = F.col("sales_year") * 12 + F.col("sales_month")
    before = Window.partitionBy("category").orderBy(month)
    previous = F.when(F.lag(month).over(before) == month - 1, F.lag("revenue").over(before))
    change = (F.col("revenue") - F.col("previous_revenue")).cast("double")
    return (monthly.withColumn("previous_revenue", previous)
                   .select("sales_year", "sales_month", "category", "revenue", "previous_revenue",
                           F.try_divide(change, F.col("previous_revenue").cast("double")).alias("growth")))


def point_in_time_sales(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Staged orders with the product attributes that were valid on the order date.

    Of a product's versions an order takes the latest one loaded by the end of its
    day, or the earliest when none was.  Versions with a negative price are left
    out.  The days of a product's versions do not overlap, so no order is repeated.
    """
    versions = (raw_products.where("price is null or price >= 0")
                            .dropDuplicates(["product_id", "_ingested_at"]))
    by_load = Window.partitionBy("product_id").orderBy("_ingested_at")
    loaded_on = F.to_date("_ingested_at")
    versions = versions.select(
        "product_id", "product_name", "category", "price", "cost",
        F.col("_ingested_at").alias("version_loaded_at"),
        F.when(F.row_number().over(by_load) > 1, loaded_on).alias("valid_from"),
        F.lead(loaded_on).over(by_load).alias("valid_to")).alias("v")
    o = orders.alias("o")
    valid = ((F.col("o.product_id") == F.col("v.product_id"))
             & (F.col("valid_from").isNull() | (F.col("order_date") >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))))
    return o.join(versions, valid, "left").select(
        "order_id", "customer_id", "o.product_id", "order_date", "final_amount", "quantity",
        "product_name", "category", "price", "cost", profit().alias("profit"), "version_loaded_at")
