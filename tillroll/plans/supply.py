"""Supply planning: which supplies the sold units consume per store, and which of
them the recommended products depend on."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import MONEY, distinct_sorted_list
from tillroll.operators.core import share_of_total

SUPPLY_DISTRIBUTION_COLUMNS = [
    "store_id", "store_name", "supply_id", "supply_name", "is_perishable",
    "estimated_supply_units_used", "estimated_supply_cost", "pct_of_store_supply_units",
    "pct_of_store_supply_cost", "current_product_count_using_supply",
    "current_products_using_supply", "recommended_product_count_using_supply",
    "recommended_products_using_supply", "recommended_promotion_pair_types",
    "is_used_by_recommended_products", "store_supply_usage_rank",
]


def store_supply_usage_from(sales: DataFrame, supplies: DataFrame) -> DataFrame:
    """Every sold unit expanded into one unit of each supply linked to its SKU.

    The bill of materials is a broadcast catalogue, so the fan-out needs no shuffle.
    """
    links = supplies.select("sku", "supply_id", "supply_name", "is_perishable", "supply_cost")
    return sales.join(links, "sku").select(
        "store_id", "store_name", "order_id", "item_id", "sku", "product_name",
        "product_type", "supply_id", "supply_name", "is_perishable", "supply_cost",
        F.lit(1).cast("bigint").alias("estimated_supply_unit_count"),
    )


def store_sku_units(sales: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Units sold per (store, SKU[, extra keys]); the pre-aggregate used before fan-out."""
    return sales.groupBy(*extra_keys, "store_id", "sku").agg(
        F.first("store_name").alias("store_name"),
        F.first("product_name").alias("product_name"),
        F.count(F.lit(1)).cast("bigint").alias("units"),
    )


def store_supply_distribution_from(
    sales: DataFrame,
    supplies: DataFrame,
    recommended: DataFrame,
    perishable_only: bool = True,
) -> DataFrame:
    """Per store and supply: units, cost, shares, rank and recommended-product usage."""
    return supply_distribution_from_units(store_sku_units(sales), supplies, recommended, perishable_only)


def supply_distribution_from_units(
    units: DataFrame,
    supplies: DataFrame,
    recommended: DataFrame,
    perishable_only: bool = True,
) -> DataFrame:
    """The supply distribution from units sold per (store, SKU).

    Equivalent to aggregating the item-by-supply fan-out, but units are counted per
    (store, SKU) first, and only that small table is multiplied out by the bill of
    materials: each link contributes `units` unit rows and `units * cost` cost.
    """
    links = supplies.select("sku", "supply_id", "supply_name", "is_perishable", "supply_cost")
    if perishable_only:
        links = links.where(F.col("is_perishable"))
    usage = units.join(links, "sku")
    keys = ["store_id", "supply_id", "supply_name", "is_perishable"]
    per_supply = usage.groupBy(*keys).agg(
        F.first("store_name").alias("store_name"),
        F.sum("units").cast("bigint").alias("estimated_supply_units_used"),
        F.sum(F.col("supply_cost") * F.col("units")).cast(MONEY).alias("estimated_supply_cost"),
        F.countDistinct("sku").cast("bigint").alias("current_product_count_using_supply"),
        distinct_sorted_list(F.col("product_name")).alias("current_products_using_supply"),
    )

    rec_links = recommended.join(links.select("sku", "supply_id"), "sku")
    rec = rec_links.groupBy("store_id", "supply_id").agg(
        F.countDistinct("sku").cast("bigint").alias("recommended_product_count_using_supply"),
        distinct_sorted_list(F.col("product_name")).alias("recommended_products_using_supply"),
        distinct_sorted_list(F.col("promotion_pair_type")).alias("recommended_promotion_pair_types"),
    )

    flagged = per_supply.join(rec, ["store_id", "supply_id"], "left")
    count = F.coalesce(F.col("recommended_product_count_using_supply"), F.lit(0)).cast("bigint")
    store_total_cost = F.sum("estimated_supply_cost").over(Window.partitionBy("store_id"))
    rank_w = Window.partitionBy("store_id").orderBy(
        F.col("estimated_supply_units_used").desc(),
        F.col("estimated_supply_cost").desc(),
        F.col("supply_id").asc(),
    )
    return flagged.select(
        "store_id", "store_name", "supply_id", "supply_name", "is_perishable",
        "estimated_supply_units_used", "estimated_supply_cost",
        share_of_total(F.col("estimated_supply_units_used"), ["store_id"]).alias(
            "pct_of_store_supply_units"
        ),
        F.round(
            F.try_divide(F.col("estimated_supply_cost"), store_total_cost.cast(MONEY)), 9
        ).cast("decimal(20,9)").alias("pct_of_store_supply_cost"),
        "current_product_count_using_supply", "current_products_using_supply",
        count.alias("recommended_product_count_using_supply"),
        "recommended_products_using_supply", "recommended_promotion_pair_types",
        (count > 0).alias("is_used_by_recommended_products"),
        F.rank().over(rank_w).cast("bigint").alias("store_supply_usage_rank"),
    )


def supply_usage_daily_from(sales: DataFrame, supplies: DataFrame) -> DataFrame:
    """Daily supply units, cost and products per store, fanned out after pre-aggregation."""
    links = supplies.select("sku", "supply_id", "supply_name", "is_perishable", "supply_cost")
    daily = store_sku_units(sales, ("order_date",)).join(links, "sku")
    return daily.groupBy("order_date", "store_id", "supply_id", "supply_name", "is_perishable").agg(
        F.sum("units").cast("bigint").alias("units_used"),
        F.sum(F.col("supply_cost") * F.col("units")).cast(MONEY).alias("supply_cost_total"),
        F.countDistinct("sku").cast("bigint").alias("products_using"),
    ).select(
        "order_date", "store_id", "supply_id", "supply_name", "is_perishable",
        "units_used", "supply_cost_total", "products_using",
    )


def supply_reorder_plan(distribution: DataFrame, forecast: DataFrame, supplies: DataFrame) -> DataFrame:
    """Units and cost of each perishable supply that a store needs on each forecast day.

    Args:
        distribution: the perishable supplies of each store, as `store_supply_distribution_from`
            finds them.
        forecast: daily units per (store, SKU).
        supplies: links of supplies to SKUs; a repeated link is used twice.
    """
    links = supplies.where("is_perishable").select("sku", "supply_id", "supply_name", "supply_cost")
    keys = ["store_id", "supply_id", "supply_name", "plan_date"]
    needed = forecast.withColumnRenamed("forecast_date", "plan_date").join(links, "sku").groupBy(*keys).agg(
        F.sum("forecast_units").alias("_units"),
        F.sum(F.col("forecast_units") * F.coalesce(F.col("supply_cost").cast("double"), F.lit(0.0))).alias("_cost"))
    days = forecast.agg(F.sort_array(F.collect_set("forecast_date")).alias("_days"))
    return distribution.crossJoin(F.broadcast(days)).withColumn("plan_date", F.explode("_days")).join(
        needed, keys, "left").select(
        "store_id", "store_name", "supply_id", "supply_name", "plan_date",
        F.col("current_product_count_using_supply").alias("products_using"),
        F.coalesce("_units", F.lit(0.0)).alias("forecast_units"),
        F.coalesce("_cost", F.lit(0.0)).alias("forecast_cost"))


# Units that the chain's weekday pattern weighs against a store's own.
PATTERN_UNITS = 10000


def supply_stock_levels(distribution: DataFrame, sales: DataFrame, supplies: DataFrame, as_of: dt.date,
                        service_level: float = 0.95, days: int = 56, horizon_days: int = 14) -> DataFrame:
    """Whole units of each perishable supply that last a store through each coming day.

    Each of the last `days` days is brought to the level of an average weekday.  The stock is the
    smallest that covers the share `service_level` of them, brought to the level of the day
    planned for.  Days without use count as 0.

    Args:
        distribution: the perishable supplies of each store.
        sales: sold units; those after `as_of` are ignored.
    """
    recent = sales.where((F.col("order_date") > F.date_sub(F.lit(as_of), days)) & (F.col("order_date") <= F.lit(as_of)))
    used = supply_usage_daily_from(recent, supplies.where("is_perishable")).withColumn("_weekday", F.weekday("order_date"))
    by_weekday = used.groupBy("store_id", "_weekday").agg(F.sum("units_used").alias("_units"))
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_weekday")
    chain = by_weekday.groupBy("_weekday").agg(F.sum("_units").alias("_chain")).withColumn(
        "_chain", F.col("_chain") / F.sum("_chain").over(Window.partitionBy()))
    stores = by_weekday.groupBy("store_id").agg(F.sum("_units").alias("_all")).select("*", weekdays)
    own, shared = F.coalesce("_units", F.lit(0)), F.coalesce("_chain", F.lit(0.0))
    pattern = stores.join(by_weekday, ["store_id", "_weekday"], "left").join(chain, "_weekday", "left").select(
        "store_id", "_weekday", (7 * (own + PATTERN_UNITS * shared) / (F.col("_all") + PATTERN_UNITS)).alias("_pattern"))

    # At most one value per day and supply, highest first; days without use stand at the end.
    from_top = days + 1 - max(1, math.ceil(days * service_level))
    keys = ["store_id", "supply_id", "supply_name"]
    levels = used.join(pattern, ["store_id", "_weekday"]).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.col("units_used") / F.col("_pattern")), asc=False).alias("_uses")).select(
        *keys, F.try_element_at("_uses", F.lit(from_top)).alias("_level"))
    plan_dates = F.explode(F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), horizon_days)))
    return distribution.select(*keys, "store_name", plan_dates.alias("plan_date")).withColumn(
        "_weekday", F.weekday("plan_date")).join(levels, keys, "left").join(pattern, ["store_id", "_weekday"], "left").select(
        "store_id", "store_name", "supply_id", "supply_name", "plan_date",
        F.coalesce(F.round(F.col("_level") * F.col("_pattern")), F.lit(0)).cast("bigint").alias("stock_units"))
