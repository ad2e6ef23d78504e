"""Product-pair promotions: score every funnel pair a store could promote and keep the
best few per store and promotion type."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import weighted_score
from tillroll.operators.core import min_max_normalize, top_k_per_group

# Feature weights of the recommendation score: source column -> (normalized name, weight).
DEFAULT_WEIGHTS = {
    "pct_of_previous_product_next_purchases": ("normalized_pair_funnel_strength", 0.35),
    "previous_product_gross_profit": ("normalized_previous_product_profit", 0.30),
    "previous_product_units_sold": ("normalized_previous_product_units_sold", 0.20),
    "next_product_gross_profit": ("normalized_next_product_profit", 0.15),
    "previous_product_avg_tax_adjusted_customer_price": ("normalized_tax_adjusted_price_penalty", -0.05),
}


@dataclass(frozen=True)
class PairRules:
    """Promotion type of a (previous, next) product-type pair; other pairs are dropped."""

    mixed: str = "food_bev_pairing"
    same: dict = field(default_factory=lambda: {
        "beverage": "bev_bev_pairing",
        "jaffle": "jaffle_jaffle_pairing",
    })

    def classify(self, previous_type: Column, next_type: Column) -> Column:
        expr = F.when(previous_type != next_type, F.lit(self.mixed))
        for product_type, label in self.same.items():
            expr = expr.when(
                (previous_type == F.lit(product_type)) & (next_type == F.lit(product_type)),
                F.lit(label),
            )
        return expr


PERFORMANCE_FEATURES = [
    "units_sold", "gross_profit", "gross_margin_percentage", "avg_tax_adjusted_customer_price",
]

RECOMMENDATION_COLUMNS = [
    "store_id", "store_name", "tax_rate", "previous_product_sku", "previous_product_name",
    "previous_product_type", "next_product_sku", "next_product_name", "next_product_type",
    "promotion_pair_type", "transition_count", "customer_count", "avg_days_between_orders",
    "pct_of_previous_product_next_purchases", "previous_product_units_sold",
    "previous_product_gross_profit", "previous_product_gross_margin_percentage",
    "previous_product_avg_tax_adjusted_customer_price", "next_product_units_sold",
    "next_product_gross_profit", "next_product_gross_margin_percentage",
    "next_product_avg_tax_adjusted_customer_price", "normalized_pair_funnel_strength",
    "normalized_previous_product_profit", "normalized_previous_product_units_sold",
    "normalized_next_product_profit", "normalized_tax_adjusted_price_penalty",
    "recommendation_score", "recommendation_rank",
]

def rank_order():
    """Best score first, then more transitions, then SKUs ascending."""
    return [
        F.col("recommendation_score").desc(),
        F.col("transition_count").desc(),
        F.col("previous_product_sku").asc(),
        F.col("next_product_sku").asc(),
    ]


def scored_pairs(
    performance: DataFrame,
    funnel: DataFrame,
    weights: dict | None = None,
    rules: PairRules | None = None,
) -> DataFrame:
    """All eligible candidates per store, normalized and scored, before ranking.

    A candidate is a funnel pair whose two SKUs both sold in the store.  Normalization
    runs per store over every kept candidate of all promotion types; pruning first
    would move the extremes.
    """
    weights = weights or DEFAULT_WEIGHTS
    rules = rules or PairRules()
    prev = performance.select(
        "store_id", "store_name", "tax_rate",
        F.col("sku").alias("previous_product_sku"),
        *[F.col(c).alias(f"previous_product_{c}") for c in PERFORMANCE_FEATURES],
    )
    nxt = performance.select(
        "store_id",
        F.col("sku").alias("next_product_sku"),
        *[F.col(c).alias(f"next_product_{c}") for c in PERFORMANCE_FEATURES],
    )
    candidates = (
        prev.join(funnel, "previous_product_sku")
        .join(nxt, ["store_id", "next_product_sku"])
        .withColumn(
            "promotion_pair_type",
            rules.classify(F.col("previous_product_type"), F.col("next_product_type")),
        )
        .where(F.col("promotion_pair_type").isNotNull())
    )
    normalized = min_max_normalize(
        candidates, ["store_id"], {src: name for src, (name, _) in weights.items()},
    )
    score = weighted_score([(F.col(name), w) for name, w in weights.values()])
    return normalized.withColumn("recommendation_score", score)


def store_pair_scores_all(performance: DataFrame, funnel: DataFrame) -> DataFrame:
    """Every candidate with its rank within (store, promotion type), nothing cut."""
    scored = scored_pairs(performance, funnel)
    w = Window.partitionBy("store_id", "promotion_pair_type").orderBy(*rank_order())
    return scored.select(
        "store_id", "previous_product_sku", "next_product_sku", "promotion_pair_type",
        "transition_count", "normalized_pair_funnel_strength",
        "normalized_previous_product_profit", "normalized_previous_product_units_sold",
        "normalized_next_product_profit", "normalized_tax_adjusted_price_penalty",
        "recommendation_score",
        F.row_number().over(w).cast("bigint").alias("recommendation_rank"),
    )


def store_product_pair_recommendations_from(
    performance: DataFrame, funnel: DataFrame, k: int = 3
) -> DataFrame:
    """Top k scored pairs per store and promotion type."""
    scored = scored_pairs(performance, funnel)
    top = top_k_per_group(
        scored, ["store_id", "promotion_pair_type"], rank_order(), k, "recommendation_rank"
    )
    return top.select(*RECOMMENDATION_COLUMNS)


def recommended_products_from(recommendations: DataFrame) -> DataFrame:
    """Distinct products on either side of a kept pair, per store and promotion type.

    Both sides come out of one pass over the recommendations.
    """
    sides = F.array(
        F.struct(
            F.col("previous_product_sku").alias("sku"),
            F.col("previous_product_name").alias("product_name"),
        ),
        F.struct(
            F.col("next_product_sku").alias("sku"),
            F.col("next_product_name").alias("product_name"),
        ),
    )
    return (
        recommendations.select("store_id", "promotion_pair_type", F.inline(sides))
        .distinct()
        .select("store_id", "promotion_pair_type", "sku", "product_name")
    )
