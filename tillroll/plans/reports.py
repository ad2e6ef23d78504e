"""Readable reports over the marts: pair leaderboards, supply reports, bestsellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.core import top_k_per_group

SUPPLY_REPORT_COLUMNS = [
    "store_name", "supply_name", "is_perishable", "estimated_supply_units_used",
    "pct_of_store_supply_units", "recommended_products_using_supply",
    "recommended_promotion_pair_types",
]


def report_pair_leaderboard(recommendations: DataFrame) -> DataFrame:
    """'previous -> next' pairings (names trimmed) by store, promotion type and rank."""
    pairing = F.concat_ws(
        " -> ", F.trim(F.col("previous_product_name")), F.trim(F.col("next_product_name"))
    )
    return recommendations.select(
        "store_name", "promotion_pair_type", "recommendation_rank",
        pairing.alias("pairing"), "transition_count", "recommendation_score",
    ).orderBy("store_name", "promotion_pair_type", "recommendation_rank")


def report_recommended_supplies(distribution: DataFrame) -> DataFrame:
    """Supplies used by recommended products; shares stay relative to all the store's rows."""
    return (
        distribution.where(F.col("is_used_by_recommended_products"))
        .orderBy(
            F.col("store_name").asc(),
            F.col("estimated_supply_units_used").desc(),
            F.col("supply_id").asc(),
        )
        .select(*SUPPLY_REPORT_COLUMNS)
    )


def report_top_supplies(distribution: DataFrame, k: int = 5) -> DataFrame:
    """Top k flagged supplies per store; shares over all flagged rows, taken before the cut."""
    flagged = distribution.where(F.col("is_used_by_recommended_products"))
    share = F.try_divide(
        F.col("estimated_supply_units_used").cast("double"),
        F.sum("estimated_supply_units_used").over(Window.partitionBy("store_id")).cast("double"),
    )
    top = top_k_per_group(
        flagged.withColumn("share", share),
        ["store_id"],
        [F.col("estimated_supply_units_used").desc(), F.col("supply_id").asc()],
        k,
        "_rank",
    )
    return top.orderBy("store_name", "store_id", "_rank").select(
        "store_name", "supply_name", "estimated_supply_units_used", "share",
        "recommended_products_using_supply",
    )


def store_bestsellers(performance: DataFrame, k: int = 5) -> DataFrame:
    """Top k products per store by units, revenue, SKU, with their share of store units."""
    share = F.col("units_sold").cast("double") / F.sum("units_sold").over(
        Window.partitionBy("store_id")
    ).cast("double")
    top = top_k_per_group(
        performance.withColumn("share_of_store_units", share),
        ["store_id"],
        [F.col("units_sold").desc(), F.col("revenue").desc(), F.col("sku").asc()],
        k,
        "bestseller_rank",
    )
    return top.select(
        "store_id", "store_name", "bestseller_rank", "sku", "product_name", "units_sold",
        "revenue", "share_of_store_units",
    )


def report_funnel_top_next_products(funnel: DataFrame, k: int = 3) -> DataFrame:
    """For each product, the k products most often bought in the next order."""
    top = top_k_per_group(
        funnel,
        ["previous_product_sku"],
        [F.col("transition_count").desc(), F.col("next_product_sku").asc()],
        k,
        "next_rank",
    )
    return top.select(
        "previous_product_sku", "previous_product_name", "next_rank", "next_product_sku",
        "next_product_name", "transition_count", "pct_of_previous_product_next_purchases",
    )
