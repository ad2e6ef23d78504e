"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written


def merge_labels(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups of linked rows in place; a label is a row of the same group.

    Every row's label is its group's lowest row, before and after.
    """
    while one.size:
        low, high = np.minimum(label[one], label[other]), np.maximum(label[one], label[other])
        apart = low != high
        one, other = one[apart], other[apart]
        if one.size:
            np.minimum.at(label, high[apart], low[apart])
            while not np.array_equal(label, lower := label[label]):
                label[:] = lower


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), named for its smallest node.

    Args:
        links: two columns of node numbers, in any order, with repeats.

    Each round hangs a node's larger neighbours, then its smaller ones, under the smallest
    node among them, until every component is a star.  Rounds grow with the logarithm of a
    component's size.  Each is written, so a lost executor repeats one round at most.  Minima
    are aggregated before shuffles; in joins Spark can split a node with very many links.
    """
    one, other = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("parent"))
    edges, state = written(edges.where("node <> parent").distinct(), "links"), None
    while True:
        found = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "parent")).alias("hash")).first()
        if found == state or not found["n"]:
            return edges.select("node", F.col("parent").alias("component")).union(
                edges.select("parent", "parent").distinct())
        state = found
        both = edges.union(edges.select("parent", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("lowest"))
        large = both.join(lowest, "node").where("parent > node").select(
            F.col("parent").alias("node"), F.col("lowest").alias("parent"))
        lowest = large.groupBy("node").agg(F.min("parent").alias("lowest"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("lowest").alias("parent")),
                              F.struct(F.col("parent").alias("node"), F.col("lowest").alias("parent")))).alias("edge"))
        edges = written(small.select("edge.*").where("node <> parent").distinct(), "links")
