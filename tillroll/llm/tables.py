"""Helpers shared by the corpus operators: intermediate tables and value-based splits."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_folder


# Spark then deletes the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared work folder and read it back.

    This cuts the lineage: a lost executor repeats only what follows the written table, and
    the shuffles that led to it no longer take up disk.
    """
    spark, folder = df.sparkSession, work_folder(df.sparkSession, name)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(folder)


def split_points(values: list, pieces: int) -> list:
    """At most `pieces - 1` distinct values that cut the sorted sample into equal parts."""
    ordered = sorted(values)
    return sorted({ordered[len(ordered) * i // pieces] for i in range(1, pieces)}) if ordered else []


def range_of(value: Column, points: list) -> Column:
    """Number of split points at or below `value`: its range, from 0 up."""
    if not points:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, points)), lambda point: point <= value))


def in_cells(rows: DataFrame, key: str, identity: str, most: int) -> DataFrame:
    """Add `cell` so that every two rows of a key share a cell with about `most` rows at most.

    The rows of a frequent key are dealt into parts by a hash of `identity`, and there is a
    cell for every two parts; other keys have the one cell 0.  Comparing the rows of each
    (key, cell) thus compares all rows of a key, however many, without one task holding them.
    """
    parts = rows.groupBy(key).count().where(F.col("count") > most).select(
        key, F.ceil(F.col("count") * 2 / most).cast("int").alias("_parts"))
    own = F.pmod(F.xxhash64(identity), F.col("_parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda part: part != own)
    cells = F.transform(others, lambda part: F.least(part, own) * F.col("_parts") + F.greatest(part, own))
    return rows.join(parts, key, "left").withColumn(
        "cell", F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0))).otherwise(cells))).drop("_parts")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by `keys` so that no group is cut between two of them."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
        kept = rows[last]
        if len(kept) < len(rows):
            yield rows[~last].reset_index(drop=True)
    if kept is not None:
        yield kept.reset_index(drop=True)
