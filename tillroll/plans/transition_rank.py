"""Long-run purchase share of each product: the stationary score of a random walk on the
next-purchase funnel with teleportation (PageRank over SKUs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

# Destination standing for "spread evenly over all nodes" (score of SKUs without
# outgoing transitions).  Not a valid SKU, so it cannot collide with one.
SPREAD = "\u0000spread"


def product_transition_rank(
    funnel: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 1000,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Power iteration s <- (1-d)/n + d * (s P + D/n) to a fixed point.

    P(a, b) = transitions a->b / transitions leaving a; D is the score of SKUs with no
    outgoing transition.  One step is a join of the current scores with an extended
    edge table and a grouped sum:

    * every real edge carries p * score(src) to dst;
    * every SKU without outgoing edges sends its whole score to a SPREAD row (D);
    * every SKU has a zero edge to itself so it keeps a row even with no inflow.

    Each step reads the previous scores once, so the plan grows linearly and is cut by
    a reliable checkpoint every few steps (a lost executor recomputes at most those).
    Iteration stops when the largest relative change over a checkpoint interval is
    below `tolerance`; the error to the fixed point is then within
    d / (1 - d) times that change.
    """
    spark = funnel.sparkSession
    checkpoint_root(spark)
    out_total = funnel.groupBy("previous_product_sku").agg(
        F.sum("transition_count").alias("_out")
    )
    real = funnel.join(out_total, "previous_product_sku").select(
        F.col("previous_product_sku").alias("src"),
        F.col("next_product_sku").alias("dst"),
        (F.col("transition_count").cast("double") / F.col("_out").cast("double")).alias("p"),
    ).checkpoint()
    nodes = (
        real.select(F.col("src").alias("sku")).union(real.select(F.col("dst").alias("sku")))
        .distinct().checkpoint()
    )
    dangling = nodes.join(real.select(F.col("src").alias("sku")).distinct(), "sku", "left_anti")
    edges = (
        real.unionByName(dangling.select(F.col("sku").alias("src"), F.lit(SPREAD).alias("dst"), F.lit(1.0).alias("p")))
        .unionByName(nodes.select(F.col("sku").alias("src"), F.col("sku").alias("dst"), F.lit(0.0).alias("p")))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "sku string, score double, score_rank bigint")
    base = (1.0 - damping) / n
    everything = Window.partitionBy()

    scores = nodes.select("sku", F.lit(1.0 / n).alias("score")).checkpoint()
    last = scores
    for step in range(1, max_iterations + 1):
        summed = (
            edges.join(scores.withColumnRenamed("sku", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        )
        spread = F.sum(F.when(F.col("dst") == SPREAD, F.col("inflow"))).over(everything)
        scores = summed.select(
            F.col("dst").alias("sku"),
            (F.lit(base) + F.lit(damping) * (F.col("inflow") + F.coalesce(spread, F.lit(0.0)) / F.lit(n))).alias("score"),
        ).where(F.col("sku") != SPREAD)
        if step % checkpoint_every == 0:
            scores = scores.checkpoint()
            change = (
                scores.join(last.withColumnRenamed("score", "_old"), "sku")
                .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("c"))
                .collect()[0]["c"]
            )
            last = scores
            if change is not None and change < tolerance:
                break
    w = Window.orderBy(F.col("score").desc(), F.col("sku").asc())
    return scores.select("sku", "score", F.row_number().over(w).cast("bigint").alias("score_rank"))
