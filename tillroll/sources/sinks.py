"""Sinks: publishing models as named tables, CSV exports, month-partitioned Parquet."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PUBLICATIONS = "model_name string, version string, row_count bigint, published_ns bigint"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_version(df: DataFrame, name: str, location: str) -> Row:
    """Write `df` to a folder of its own under `<location>/<name>` and record it as complete.

    The record comes last, so a write that stops half-way is never read.  Earlier versions
    stay in their folders.
    """
    spark = df.sparkSession
    version = f"{location.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(version)
    rows = spark.read.schema(df.schema).parquet(version).count()
    record = spark.createDataFrame([(name, version, rows, time.time_ns())], PUBLICATIONS)
    record.coalesce(1).write.mode("append").json(f"{location.rstrip('/')}/publications")
    return record.first()


def read_records(spark: SparkSession, folder: str, schema: str) -> list[Row]:
    """The few JSON records that jobs left in a folder; none if there is no such folder yet."""
    try:
        return spark.read.schema(schema).json(folder).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def publications(spark: SparkSession, location: str) -> list[Row]:
    """Complete versions of the models under `location`, oldest first."""
    records = read_records(spark, f"{location.rstrip('/')}/publications", PUBLICATIONS)
    return sorted(records, key=lambda record: record["published_ns"])


def name_version(spark: SparkSession, version: Row, dataset: str) -> DataFrame:
    """Make `<dataset>.<model name>` the table of a written version.

    A table of the same columns is switched to the new folder in one step, so readers see
    either version whole.  A managed table of that name is not ours and is left alone.
    """
    table = f"{_quote(dataset)}.{_quote(version['model_name'])}"
    location = version["version"].replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(dataset)}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a managed table and is not replaced")
        if spark.table(table).dtypes == spark.read.parquet(version["version"]).dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return spark.table(table)


def publish_model(df: DataFrame, name: str, dataset: str, location: str) -> DataFrame:
    """Write `df` under `location` and expose it as the table `<dataset>.<name>`.

    Publishing again replaces what the name stands for and never appends.  The old version
    is readable until the new one is complete.
    """
    return name_version(df.sparkSession, write_version(df, name, location), dataset)


def read_published(spark: SparkSession, name: str, location: str) -> DataFrame:
    """The latest complete version of a model under `location`, whatever tables exist."""
    versions = [record for record in publications(spark, location) if record["model_name"] == name]
    if not versions:
        raise LookupError(f"{name} is not published under {location}")
    return spark.read.parquet(versions[-1]["version"])


def export_csv(df: DataFrame, folder: str) -> None:
    """Headed CSV files, fields quoted where needed, quotes doubled, blanks at either end kept, nulls empty.

    The folder must not exist yet; an export never replaces files it did not write.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(folder)
    )


def read_csv_export(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read files written by `export_csv` back with the report's schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def write_by_month(df: DataFrame, folder: str, date_col: str = "order_date") -> None:
    """Write rows under `<folder>/order_month=YYYY-MM-01/`, a null month in its own folder.

    Dynamic partition overwrite replaces exactly the months present in `df` and leaves
    every other month's folder untouched, so a re-run of some months never duplicates.
    Rows are range-clustered by month (then a row hash), so each task writes into few
    month folders while a very busy month is still split across many tasks.
    """
    with_month = df.withColumn("order_month", F.trunc(F.col(date_col), "month"))
    (
        with_month.repartitionByRange(F.col("order_month"), F.xxhash64(*[F.col(c) for c in df.columns]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("order_month")
        .parquet(folder)
    )


def read_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)
