"""Streaming sources: raw tables arriving as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import RAW_SCHEMAS


def read_raw_stream(
    spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 1 << 30
) -> DataFrame:
    """Stream the Parquet files of raw table `name` arriving in `folder`, oldest first.

    The declared schema is given up front (streams never infer).  A micro-batch takes the
    new files up to `max_bytes_per_trigger`, and one file at least.  Each batch reads what
    came before it, so their number follows the volume of data and not that of files.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(folder)
    )
