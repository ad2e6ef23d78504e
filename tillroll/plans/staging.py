"""Staging models: one output row per raw row, renamed and typed; nothing is filtered,
trimmed or deduplicated here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.core import once_per_id
from tillroll.functions import (
    cents_to_dollars,
    order_date_of,
    parse_utc_timestamp,
    rate_to_decimal,
)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name")
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with a parsed UTC time, its calendar date and amounts in dollars."""
    text = F.col("ordered_at")
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        F.col("store_id"),
        parse_utc_timestamp(text).alias("ordered_at"),
        order_date_of(text).alias("order_date"),
        cents_to_dollars(F.col("subtotal")).alias("order_subtotal"),
        cents_to_dollars(F.col("tax_paid")).alias("order_tax_paid"),
        cents_to_dollars(F.col("order_total")).alias("order_total"),
    )


def stg_items(raw_items: DataFrame) -> DataFrame:
    return raw_items.select(
        F.col("id").alias("item_id"), F.col("order_id"), F.col("sku")
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        F.col("sku"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars(F.col("price")).alias("product_price"),
    )


def stg_stores(raw_stores: DataFrame) -> DataFrame:
    return raw_stores.select(
        F.col("id").alias("store_id"),
        F.col("name").alias("store_name"),
        parse_utc_timestamp(F.col("opened_at")).alias("opened_at"),
        rate_to_decimal(F.col("tax_rate")).alias("tax_rate"),
    )


def stg_supplies(raw_supplies: DataFrame) -> DataFrame:
    return raw_supplies.select(
        F.col("id").alias("supply_id"),
        F.col("name").alias("supply_name"),
        F.col("perishable").cast("boolean").alias("is_perishable"),
        F.col("sku"),
        cents_to_dollars(F.col("cost")).alias("supply_cost"),
    )


def orders_once(raw_orders: DataFrame, amounts: bool = True) -> DataFrame:
    """Staged orders, one per order id (rows sharing an id are copies).

    Without `amounts` the money columns are neither read nor shuffled.  As in `items_once`, one
    shuffle serves this step and a join by order that follows it.
    """
    orders = stg_orders(raw_orders).repartition("order_id")
    return once_per_id(orders if amounts else orders.drop("order_subtotal", "order_tax_paid", "order_total"))


def items_once(raw_items: DataFrame) -> DataFrame:
    """Staged items that name an order, one per item id (rows sharing an id are copies).

    Items are dealt out by order before copies are removed, so that one shuffle serves this
    step and the join with orders that follows it.
    """
    return once_per_id(stg_items(raw_items).where("order_id is not null").repartition("order_id"))
