"""Seed loading: catalogue CSV files (products, stores, supplies) into typed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import RAW_SCHEMAS

SEED_TABLES = ("raw_products", "raw_stores", "raw_supplies")


def read_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed seed CSV with the declared schema of raw table `name`.

    The schema is declared, never inferred; header names are matched to it without
    regard to case; a quote within a quoted field is doubled; blanks around values are kept; an empty field is null.  A
    malformed row (wrong field count, a value that does not parse) fails the read
    instead of being dropped.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def load_seeds(spark: SparkSession, seed_folder: str, target: str) -> dict[str, DataFrame]:
    """Load `<seed_folder>/<table>.csv` for each catalogue into `<target>/<table>` Parquet.

    Returns the written tables read back.  Writing forces the full parse, so a
    malformed file fails here, before any model reads it.
    """
    loaded = {}
    for name in SEED_TABLES:
        read_seed_csv(spark, f"{seed_folder.rstrip('/')}/{name}.csv", name).write.mode(
            "overwrite"
        ).parquet(f"{target.rstrip('/')}/{name}")
        loaded[name] = spark.read.parquet(f"{target.rstrip('/')}/{name}")
    return loaded
