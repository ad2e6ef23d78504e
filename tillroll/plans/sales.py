"""Unit economics: every sold unit with its cost, profit, margin and taxed price, and
per-store product performance built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import DEC9, MONEY, ratio_dec9
from tillroll.plans import staging
from tillroll.sources.raw import RawSources

SALES_ENRICHED_COLUMNS = [
    "store_id", "store_name", "tax_rate", "order_id", "customer_id", "ordered_at",
    "order_date", "item_id", "sku", "product_name", "product_type", "product_price",
    "total_supply_cost", "gross_profit", "gross_margin_percentage",
    "tax_adjusted_customer_price", "sold_unit_count",
]


def product_unit_cost(raw_supplies: DataFrame) -> DataFrame:
    """Summed cost of every bill-of-materials row per SKU; a repeated link counts twice."""
    return product_unit_cost_from(staging.stg_supplies(raw_supplies))


def product_unit_cost_from(supplies: DataFrame) -> DataFrame:
    """Unit cost per SKU from staged supplies."""
    return supplies.groupBy("sku").agg(F.sum("supply_cost").cast(MONEY).alias("total_supply_cost"))


def enrich_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, stores: DataFrame,
    unit_cost: DataFrame,
) -> DataFrame:
    """Join staged items to staged orders, products, stores and per-SKU unit cost.

    Items and orders are the growing facts and meet in a shuffle join on order_id;
    Spark broadcasts the three catalogues while they are small, so the best-selling SKU
    does not concentrate in one task.  Orphans on any inner join vanish; a SKU without
    supplies keeps its rows with null cost, profit and margin.
    """
    return enrich_lines(items.join(orders, "order_id"), products, stores, unit_cost)


def enrich_lines(lines: DataFrame, products: DataFrame, stores: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """Join items that already carry their order's columns to the three catalogues."""
    sold = (
        lines.join(products, "sku")
        .join(stores, "store_id")
        .join(unit_cost, "sku", "left")
    )
    price = F.col("product_price")
    profit = (price - F.col("total_supply_cost")).cast(MONEY)
    return sold.select(
        "store_id", "store_name", "tax_rate", "order_id", "customer_id", "ordered_at",
        "order_date", "item_id", "sku", "product_name", "product_type", "product_price",
        "total_supply_cost",
        profit.alias("gross_profit"),
        ratio_dec9(profit, price).alias("gross_margin_percentage"),
        F.round(price * (F.lit(1) + F.col("tax_rate")), 9).cast(DEC9).alias(
            "tax_adjusted_customer_price"
        ),
        F.lit(1).cast("bigint").alias("sold_unit_count"),
    )


def sales_enriched(raw: RawSources) -> DataFrame:
    """One row per sold unit (once per item id) with store, order, product and economics."""
    return enrich_items(
        staging.items_once(raw.items),
        staging.orders_once(raw.orders, amounts=False),
        staging.stg_products(raw.products),
        staging.stg_stores(raw.stores),
        product_unit_cost(raw.supplies),
    )


def store_product_performance_from(sales: DataFrame) -> DataFrame:
    """Aggregate sold units per (store, SKU) and rank products within each store.

    The aggregate is partial on the map side; its output has one row per store and
    product, a catalogue-sized table, so the per-store rank window stays small.
    """
    agg = sales.groupBy("store_id", "sku").agg(
        F.first("store_name").alias("store_name"),
        F.first("tax_rate").alias("tax_rate"),
        F.first("product_name").alias("product_name"),
        F.first("product_type").alias("product_type"),
        F.count(F.lit(1)).cast("bigint").alias("units_sold"),
        F.sum("product_price").cast(MONEY).alias("revenue"),
        F.sum("total_supply_cost").cast(MONEY).alias("total_supply_cost"),
        F.sum("gross_profit").cast(MONEY).alias("gross_profit"),
        F.avg("tax_adjusted_customer_price").alias("_avg_taxed"),
    )
    w = Window.partitionBy("store_id").orderBy(
        F.col("units_sold").desc(), F.col("gross_profit").desc_nulls_last(), F.col("sku").asc()
    )
    return agg.select(
        "store_id", "store_name", "tax_rate", "sku", "product_name", "product_type",
        "units_sold", "revenue", "total_supply_cost", "gross_profit",
        ratio_dec9(F.col("gross_profit"), F.col("revenue")).alias("gross_margin_percentage"),
        F.round(F.col("_avg_taxed"), 9).cast(DEC9).alias("avg_tax_adjusted_customer_price"),
        F.rank().over(w).cast("bigint").alias("product_popularity_rank"),
    )


def store_product_performance(raw: RawSources) -> DataFrame:
    return store_product_performance_from(sales_enriched(raw))
