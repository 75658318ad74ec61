"""Declared schemas of the raw tables and of landed order records."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("_ingested_at", T.TimestampNTZType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("gross_margin", T.DoubleType()),
    T.StructField("_ingested_at", T.TimestampNTZType()),
])

# Order columns as a source system sends them (CSV and JSON drops).
ORDER_RECORD = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DecimalType(5, 4)),
    T.StructField("created_at", T.TimestampNTZType()),
])

LINEAGE = T.StructType([
    T.StructField("_ingested_at", T.TimestampNTZType()),
    T.StructField("_source_file", T.StringType()),
])

RAW_ORDERS = T.StructType(ORDER_RECORD.fields + LINEAGE.fields)

# Customer records as customer CSV exports carry them.
CUSTOMER_EXPORT = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "landing_files": LANDING_FILES,
}
