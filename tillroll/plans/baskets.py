"""Market-basket analytics over the distinct known products of each order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import funnel


def order_sku_sets(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per existing order with a non-empty basket: (order_id, skus sorted)."""
    lines = funnel.basket_lines(items, products).join(
        orders.select("order_id"), "order_id", "left_semi"
    )
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("skus"))


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row through a broadcast equi-join on a constant."""
    one = F.lit(1).alias("_one")
    return df.select("*", one).join(
        F.broadcast(total.select("*", F.lit(1).alias("_one"))), "_one"
    ).drop("_one")


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Identical baskets collapsed with their order count.

    Shops sell the same few combinations again and again, so the number of distinct
    baskets grows far slower than the number of orders; pair counting then expands
    each distinct basket once instead of every order.
    """
    return baskets.groupBy("skus").agg(F.count(F.lit(1)).alias("orders"))


def same_basket_pair_affinity(baskets: DataFrame) -> DataFrame:
    """Co-occurrence, support, confidence and lift for every ordered pair of products."""
    counted = distinct_baskets(baskets)
    n_orders = baskets.agg(F.count(F.lit(1)).alias("n"))
    singles = (
        counted.select(F.explode("skus").alias("sku"), "orders")
        .groupBy("sku").agg(F.sum("orders").alias("orders_with"))
    )
    pairs = (
        counted.select(
            F.explode("skus").alias("sku_a"), "skus", "orders"
        )
        .select("sku_a", F.explode("skus").alias("sku_b"), "orders")
        .where(F.col("sku_a") != F.col("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.sum("orders").cast("bigint").alias("orders_with_both"))
    )
    a = singles.select(F.col("sku").alias("sku_a"), F.col("orders_with").alias("_with_a"))
    b = singles.select(F.col("sku").alias("sku_b"), F.col("orders_with").alias("_with_b"))
    n = F.col("n").cast("double")
    both = F.col("orders_with_both").cast("double")
    confidence = both / F.col("_with_a").cast("double")
    return (
        with_total(pairs.join(a, "sku_a").join(b, "sku_b"), n_orders)
        .select(
            "sku_a", "sku_b", "orders_with_both",
            (both / n).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("_with_b").cast("double") / n)).alias("lift"),
        )
    )


def fp_growth_model(baskets: DataFrame, min_support: float, min_confidence: float = 0.0):
    """Spark's parallel FP-Growth over one row per non-empty basket."""
    return FPGrowth(
        itemsCol="skus", minSupport=min_support, minConfidence=min_confidence
    ).fit(baskets.select("skus"))


def frequent_basket_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set contained in at least min_support of the non-empty baskets.

    FP-Growth is exact: it keeps sets whose count reaches ceil(min_support * N).
    """
    n_orders = baskets.agg(F.count(F.lit(1)).alias("n"))
    sets = fp_growth_model(baskets, min_support).freqItemsets
    return with_total(sets, n_orders).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("item_count"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq").cast("double") / F.col("n").cast("double")).alias("support"),
    )


def basket_association_rules(
    baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Rules 'antecedent -> consequent' from the frequent sets, one consequent each."""
    rules = fp_growth_model(baskets, min_support, min_confidence).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
