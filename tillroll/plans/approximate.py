"""Approximate aggregates for very large histories: sketches instead of exact distinct
counts and sorts.  Each keeps a fixed-size state per group, merged across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the register count of the HLL distinct-count sketches (Apache DataSketches,
# built into Spark).  At 14 the relative standard error is about 0.8%; small groups are
# kept as an exact list of hashed coupons, so counts in the hundreds come out exact.
# A sketch is at most about 16 KB per group and merges across tasks.
SKETCH_LG_K = 14

# Rank accuracy of the quantile sketch: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K):
    """Estimated distinct non-null values of `column` from a mergeable HLL sketch."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))).cast("bigint")


def approx_funnel_customer_count(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("previous_product_sku", "next_product_sku").agg(
        F.count(F.lit(1)).cast("bigint").alias("transition_count"),
        approx_distinct("customer_id").alias("approx_customer_count"),
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    totals = orders.where(F.col("order_total").isNotNull())
    q = F.percentile_approx(
        F.col("order_total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return totals.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q")
    ).select(
        "store_id", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_monthly_active_customers(orders: DataFrame) -> DataFrame:
    active = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return active.groupBy("store_id", F.trunc("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        approx_distinct("customer_id").alias("approx_customers"),
    )
