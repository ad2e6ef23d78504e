"""Validation of raw facts: clean rows to one table, broken rows with reasons to a
quarantine, plus order-total reconciliation against list prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import MONEY, parse_utc_timestamp
from tillroll.operators.core import once_per_id
from tillroll.plans import staging
from tillroll.session import stored


def reasons_column(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the broken rules, sorted ascending and joined by ','; null if none broke."""
    names = sorted(rules, key=lambda r: r[0])
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in names]), lambda x: x.isNotNull()
    )
    return F.when(F.size(broken) > 0, F.array_join(broken, ","))


def order_rules(orders: DataFrame, store_ids: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Raw orders tagged with whether their store exists, and the order rules."""
    known = store_ids.select(F.col("id").alias("store_id")).distinct().withColumn(
        "_known_store", F.lit(True)
    )
    tagged = orders.join(known, "store_id", "left")
    negative = (
        (F.col("subtotal") < 0) | (F.col("tax_paid") < 0) | (F.col("order_total") < 0)
    )
    rules = [
        ("bad_ordered_at", parse_utc_timestamp(F.col("ordered_at")).isNull()),
        ("unknown_store", F.col("_known_store").isNull()),
        ("missing_tax", F.col("tax_paid").isNull()),
        ("total_mismatch", F.col("tax_paid").isNotNull()
         & (F.col("order_total") != F.col("subtotal") + F.col("tax_paid"))),
        ("negative_amount", F.coalesce(negative, F.lit(False))),
    ]
    return tagged, rules


def validate_orders(raw_orders: DataFrame, raw_stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean staged orders, quarantine of (order_id, reasons)), once per order id.

    The checked rows are written once, as both results read them.
    """
    tagged, rules = order_rules(once_per_id(raw_orders), raw_stores)
    checked = stored(tagged.withColumn("_reasons", reasons_column(rules)), "checked_orders")
    clean = staging.stg_orders(
        checked.where(F.col("_reasons").isNull()).select(*raw_orders.columns)
    )
    quarantine = checked.where(F.col("_reasons").isNotNull()).select(
        F.col("id").alias("order_id"), F.col("_reasons").alias("reasons")
    )
    return clean, quarantine


def validate_items(
    raw_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(clean staged items, quarantine of (item_id, order_id, sku, reasons)), once per id.

    The order check is a left join on distinct order ids (a shuffle join: orders grow);
    the product check joins the broadcast menu.
    """
    items = once_per_id(raw_items)
    order_ids = raw_orders.select(F.col("id").alias("order_id")).distinct().withColumn(
        "_known_order", F.lit(True)
    )
    skus = raw_products.select("sku").distinct().withColumn("_known_sku", F.lit(True))
    tagged = items.join(order_ids, "order_id", "left").join(skus, "sku", "left")
    rules = [
        ("null_sku", F.col("sku").isNull()),
        ("unknown_sku", F.col("sku").isNotNull() & F.col("_known_sku").isNull()),
        ("unknown_order", F.col("_known_order").isNull()),
    ]
    checked = stored(tagged.withColumn("_reasons", reasons_column(rules)), "checked_items")
    clean = staging.stg_items(checked.where(F.col("_reasons").isNull()).select("id", "order_id", "sku"))
    quarantine = checked.where(F.col("_reasons").isNotNull()).select(
        F.col("id").alias("item_id"), "order_id", "sku", F.col("_reasons").alias("reasons")
    )
    return clean, quarantine


def order_total_reconciliation(
    raw_orders: DataFrame, raw_items: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Orders whose recorded subtotal differs from the list prices of their items."""
    orders = staging.orders_once(raw_orders)
    items = staging.items_once(raw_items)
    prices = staging.stg_products(raw_products).select("sku", "product_price")
    per_order = items.join(prices, "sku", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_count"),
        F.count_if(F.col("product_price").isNull()).cast("bigint").alias("unknown_sku_items"),
        F.sum("product_price").cast(MONEY).alias("_value"),
    )
    joined = orders.join(per_order, "order_id", "left")
    value = F.coalesce(F.col("_value"), F.lit(0).cast(MONEY)).cast(MONEY)
    out = joined.select(
        "order_id", "store_id", "order_subtotal", value.alias("item_value"),
        (F.col("order_subtotal") - value).cast(MONEY).alias("difference"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("unknown_sku_items"), F.lit(0)).cast("bigint").alias("unknown_sku_items"),
    )
    return out.where(~F.col("order_subtotal").eqNullSafe(F.col("item_value")))
