"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should run the jobs with.  AQE re-plans joins and coalesces or
# splits shuffle partitions at run time from real sizes, which is what keeps the skewed
# keys of this data (one best-selling product, one corporate customer) from stalling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


@contextmanager
def plain_unions(spark: SparkSession) -> Iterator[None]:
    """Run queries whose unions are joined or grouped afterwards on a shuffle of their own.

    Spark moves semi and anti joins below a union and then takes the union to be dealt out by
    the join key.  Once partitions are merged at run time that no longer holds: the query
    fails, or rows of one key meet in no task.
    """
    key = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session; a job never invents a machine-local folder, so a missing
    setting is an error the caller must fix by configuring `spark.checkpoint.dir`.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/tillroll/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh work folder and read it back, so that it is computed once.

    Ids are long texts of few different characters, which zstd makes about half as large.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
