"""How soon buyers of a product order again, with those who have not come back yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import days_between
from tillroll.plans import funnel


def product_return_curve(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Share of a product's buyers not yet back after each number of days (Kaplan-Meier).

    Every product in an order of a known customer and day starts one wait.  It ends with the
    customer's next order, or is still open on the latest day of all orders.  An open wait counts
    among those at risk for as long as it has lasted, so recent buyers do not look like lost ones.

    Returns a row per SKU and number of days after which someone came back.  The running totals
    are taken over at most one row per SKU and day.
    """
    dated = orders.where("customer_id is not null and order_date is not null")
    numbered = funnel.number_customer_orders(dated.select("order_id", "customer_id", "ordered_at", "order_date"))
    following = numbered.select("customer_id", (F.col("customer_order_number") - 1).alias("customer_order_number"),
                                F.col("order_date").alias("_next_date"))
    latest = orders.agg(F.max("order_date").alias("_latest"))
    waits = numbered.join(following, ["customer_id", "customer_order_number"], "left").crossJoin(latest).select(
        "order_id", F.col("_next_date").isNotNull().alias("_returned"),
        days_between(F.coalesce("_next_date", "_latest"), F.col("order_date")).alias("days"))
    counts = funnel.basket_lines(items, products).join(waits, "order_id").groupBy("sku", "days").agg(
        F.count(F.lit(1)).alias("_waits"), F.count_if("_returned").alias("returned"))

    longest_first = Window.partitionBy("sku").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("sku").orderBy("days")
    curve = counts.withColumn("at_risk", F.sum("_waits").over(longest_first)).where("returned > 0").withColumn(
        "not_returned_share", F.product(1 - F.col("returned") / F.col("at_risk")).over(shortest_first))
    return curve.join(products.select("sku", "product_name", "product_type"), "sku").select(
        "sku", "product_name", "product_type", "days", "at_risk", "returned", "not_returned_share")
