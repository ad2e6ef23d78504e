"""Compare two builds of a model before the newer one replaces the published one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_builds(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key that was added, removed or changed between two builds.

    Args:
        old, new: two builds with the same columns, in any order.
        keys: the columns that identify a row; a null key equals a null key.

    Returns the keys, `change` ('added', 'removed' or 'changed') and `changed_columns`, the
    names of the columns that differ, sorted and joined by commas (null for added and removed
    keys).  Values compare exactly, and null equals only null.  The builds meet in one
    shuffle join on the keys, so neither has to fit in memory.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns differ: {sorted(set(old.columns) ^ set(new.columns))}")
    values = sorted(set(new.columns) - set(keys))

    def version(build: DataFrame, name: str) -> DataFrame:
        # Structs compare with nulls as equal values, so null keys meet as well.
        return build.select(F.struct(*keys).alias("key"), F.struct(F.lit(True).alias("_there"), *values).alias(name))

    differing = F.concat_ws(",", *[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values])
    change = (F.when(F.col("old._there").isNull(), "added").when(F.col("new._there").isNull(), "removed")
              .when(differing != "", "changed"))
    return (
        version(old, "old").join(version(new, "new"), "key", "full")
        .select("key.*", change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
        .where("change is not null")
    )
