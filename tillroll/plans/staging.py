"""Staging models: clean and deduplicate the raw tables.

Staged models are lazy DataFrames (published as session views); the marts
read them directly, so Catalyst inlines them into each mart's plan and
pushes their filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import final_amount, gross_margin
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.filters import require_columns

STAGED_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "amount",
                        "quantity", "discount", "final_amount", "created_at", "_ingested_at"]
STAGED_CUSTOMER_COLUMNS = ["id", "name", "email", "city", "state", "created_at"]
STAGED_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "cost",
                          "gross_margin"]
ORDER_KEY_COLUMNS = ["order_id", "customer_id", "order_date"]


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Newest customer row per e-mail address.

    E-mails are grouped exactly as stored (case, spaces and Unicode form
    matter) and all NULL e-mails form one group.  The kept row has the latest
    ``created_at``, a NULL ``created_at`` counting as latest; ties go to the
    smallest ``customer_id``, then the latest ``_ingested_at``.  Rows equal in
    ``customer_id`` and ``_ingested_at`` are copies, so the choice is
    deterministic, and the rule is idempotent on its own output.
    """
    kept = latest_per_key(
        raw_customers, ["email"],
        [F.col("created_at").desc_nulls_first(), F.col("customer_id").asc_nulls_last(),
         F.col("_ingested_at").desc_nulls_last()])
    return kept.select(F.col("customer_id").alias("id"), "name", "email", "city", "state",
                       "created_at")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with an id, a customer and a date, plus the discounted amount.

    Repeated rows and ids, NULL products, unknown customers and NULL or
    negative amounts all pass; they are reported by the quality checks.
    """
    kept = require_columns(raw_orders, ORDER_KEY_COLUMNS)
    return kept.select("order_id", "customer_id", "product_id", "order_date", "amount",
                       "quantity", "discount", final_amount().alias("final_amount"),
                       "created_at", "_ingested_at")


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Products with an id and a non-negative (or unknown) price.

    ``gross_margin`` is kept when supplied, else derived as
    ``(price - cost) / price``.  Repeated product ids pass through.
    """
    kept = raw_products.where(F.col("product_id").isNotNull()
                              & (F.col("price").isNull() | (F.col("price") >= 0)))
    return kept.select("product_id", "product_name", "category", "price", "cost",
                       F.coalesce(F.col("gross_margin"), gross_margin())
                       .alias("gross_margin"))
