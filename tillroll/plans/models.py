"""Intermediate models: order history per customer and order-level metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import order_value_segment, profit
from tillroll.operators.sequence import with_group_row_number

HISTORY_COLUMNS = ["customer_id", "customer_name", "order_id", "order_date", "final_amount",
                   "quantity", "category", "price", "gross_margin"]


def customer_order_history(customers: DataFrame, orders: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Every staged customer with each order, its product and a recency rank.

    Customers are left-joined to orders, orders to products (a repeated
    product id multiplies rows).  A customer without orders keeps one row with
    NULL order columns and rank 1.  ``recency_rank`` numbers a customer's rows
    newest order first, then by order id and the remaining columns, so rows
    still tied are identical.  The rank is computed with a skew-safe per-group
    numbering, because one customer may hold a large share of all orders.
    """
    o = orders.select("customer_id", "order_id", "order_date", "final_amount", "quantity",
                      "product_id")
    p = products.select("product_id", "category", "price", "gross_margin")
    c = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    # customers LEFT JOIN orders, written as an inner join plus the customers
    # without orders: AQE can split a hot customer's orders across tasks in an
    # inner join, but never the right side of a left outer join.
    with_orders = (o.join(c, "customer_id", "inner")
                    .join(p, "product_id", "left")
                    .select(*HISTORY_COLUMNS))
    buyers = o.select("customer_id").distinct()
    idle = c.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "customer_name",
        *[F.lit(None).cast(t).alias(n) for n, t in (
            ("order_id", "bigint"), ("order_date", "date"), ("final_amount", "decimal(25,6)"),
            ("quantity", "bigint"), ("category", "string"), ("price", "decimal(18,2)"),
            ("gross_margin", "double"))])
    joined = with_orders.unionByName(idle)
    order = [F.col("order_date").desc_nulls_first(), F.col("order_id").asc_nulls_first(),
             "final_amount", "quantity", "category", "price", "gross_margin"]
    return with_group_row_number(joined, ["customer_id"], order, "recency_rank")


def order_metrics(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each staged order with product attributes, implied profit and value tier."""
    p = products.select("product_id", "category", "product_name", "gross_margin", "price", "cost")
    joined = orders.join(p, "product_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_date", "final_amount", "quantity", "category",
        "product_name", "gross_margin",
        profit("final_amount", "price", "cost").alias("profit"),
        order_value_segment("final_amount").alias("order_value_segment"))
