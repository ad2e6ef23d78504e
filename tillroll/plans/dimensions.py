"""Dimensions and the order fact: products, stores, customers, calendar, orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import MONEY, days_between
from tillroll.operators.core import join_lookup
from tillroll.plans import funnel, staging
from tillroll.sources.raw import RawSources


def dim_product(raw: RawSources) -> DataFrame:
    """Menu items with unit cost, unit profit, supply count and perishable dependence."""
    products = staging.stg_products(raw.products)
    links = raw.supplies.groupBy("sku").agg(
        F.sum("cost").alias("_cost_cents"),
        F.countDistinct("id").cast("bigint").alias("supply_count"),
        F.max(F.coalesce(F.col("perishable"), F.lit(False))).alias("has_perishable_supply"),
    )
    joined = products.join(links, "sku", "left")
    cost = (F.col("_cost_cents").cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
    return joined.select(
        "sku", "product_name", "product_type", "product_description", "product_price",
        cost.alias("total_supply_cost"),
        (F.col("product_price") - cost).cast(MONEY).alias("unit_gross_profit"),
        F.coalesce(F.col("supply_count"), F.lit(0)).cast("bigint").alias("supply_count"),
        F.coalesce(F.col("has_perishable_supply"), F.lit(False)).alias("has_perishable_supply"),
    )


def dim_store(raw: RawSources) -> DataFrame:
    """Stores with order activity; orders naming unknown stores are not counted."""
    stores = staging.stg_stores(raw.stores)
    activity = staging.orders_once(raw.orders).groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.countDistinct("customer_id").cast("bigint").alias("customer_count"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
    )
    return stores.join(activity, "store_id", "left").select(
        "store_id", "store_name", "opened_at", "tax_rate",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint").alias("customer_count"),
        "first_ordered_at", "last_ordered_at",
    )


def dim_customer_summary(raw: RawSources) -> DataFrame:
    """Customer grain: order count, first/last order, repeat flag, days to 2nd order, spend.

    Totals are map-side combined aggregates; the gap to the second order comes from the
    skew-safe order numbering, keeping only numbers 1 and 2.
    """
    customers = staging.stg_customers(raw.customers)
    orders = staging.orders_once(raw.orders)
    totals = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
        F.sum("order_total").cast(MONEY).alias("_spend"),
    )
    numbered = funnel.number_customer_orders(
        orders.select("order_id", "customer_id", "ordered_at", "order_date")
    ).where(F.col("customer_order_number") <= 2)
    gaps = numbered.groupBy("customer_id").agg(
        F.max(F.when(F.col("customer_order_number") == 1, F.col("order_date"))).alias("_d1"),
        F.max(F.when(F.col("customer_order_number") == 2, F.col("order_date"))).alias("_d2"),
        F.max("customer_order_number").alias("_max_n"),
    )
    out = customers.join(totals, "customer_id", "left").join(gaps, "customer_id", "left")
    count = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    return out.select(
        "customer_id", "customer_name", count.alias("order_count"),
        "first_ordered_at", "last_ordered_at",
        (count >= 2).alias("is_repeat_customer"),
        F.when(F.col("_max_n") >= 2, days_between(F.col("_d2"), F.col("_d1"))).alias(
            "days_to_second_order"
        ),
        F.coalesce(F.col("_spend"), F.lit(0).cast(MONEY)).cast(MONEY).alias("total_spend"),
    )


def fct_orders(raw: RawSources) -> DataFrame:
    """Each distinct order with names, amounts, item counts and its sequence number."""
    orders = staging.orders_once(raw.orders)
    items = staging.items_once(raw.items)
    prices = staging.stg_products(raw.products).select("sku", "product_price")
    item_stats = items.join(prices, "sku", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_count"),
        F.sum("product_price").cast(MONEY).alias("item_value"),
    )
    numbers = funnel.number_customer_orders(
        orders.select("order_id", "customer_id", "ordered_at")
    ).select("order_id", "customer_order_number")
    customers = staging.stg_customers(raw.customers)
    stores = staging.stg_stores(raw.stores).select("store_id", "store_name")
    with_items = orders.join(item_stats, "order_id", "left").join(numbers, "order_id", "left")
    out = join_lookup(with_items, customers, "customer_id", spread_nulls_by="order_id").join(
        stores, "store_id", "left"
    )
    return out.select(
        "order_id", "customer_id", "customer_name", "store_id", "store_name", "ordered_at",
        "order_date", "order_subtotal", "order_tax_paid", "order_total",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("item_value"), F.lit(0).cast(MONEY)).cast(MONEY).alias("item_value"),
        "customer_order_number",
        (F.col("customer_order_number") == 1).alias("is_first_order"),
    )


def dim_date(raw: RawSources) -> DataFrame:
    """Every calendar day from the first to the last order date.

    The date range is a two-value aggregate; `sequence` then generates the days on an
    executor, one row per day of the (bounded) calendar span.
    """
    bounds = staging.stg_orders(raw.orders).agg(
        F.min("order_date").alias("lo"), F.max("order_date").alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day")
    )
    dow = ((F.dayofweek("date_day") + 5) % 7 + 1).cast("int")
    return days.select(
        "date_day",
        F.year("date_day").cast("int").alias("year"),
        F.month("date_day").cast("int").alias("month"),
        F.dayofmonth("date_day").cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_sub("date_day", dow - 1).alias("week_start"),
        F.trunc("date_day", "month").alias("month_start"),
        (dow >= 6).alias("is_weekend"),
    )
