"""Customer records that belong to one person, and the orders of all their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import shared_value_components


def customer_identities(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with their customer ids, orders and lifetime value.

    Records belong together if they share the customer id or the e-mail, without
    regard to case and outer spaces, and so on through others.  Missing and blank
    e-mails connect nothing.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    people = shared_value_components(customers.select("customer_id", email.alias("email")), "customer_id", "email")
    people = people.withColumnRenamed("component", "person_id")
    # Orders are summed per customer and order first, so a busy customer stays small.
    spent = orders.groupBy("customer_id", "order_id").agg(F.sum("final_amount").alias("amount"))
    totals = people.join(spent, "customer_id").groupBy("person_id", "order_id").agg(F.sum("amount").alias("amount"))
    totals = totals.groupBy("person_id").agg(
        F.count("order_id").alias("total_orders"), F.sum("amount").cast("decimal(35,6)").alias("lifetime_value"))
    ids = people.groupBy("person_id").agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    return ids.join(totals, "person_id", "left").select(
        "person_id", "customer_ids", F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "lifetime_value")
