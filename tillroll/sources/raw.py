"""Resolve named raw sources to DataFrames with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import with_short_ids
from tillroll.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan `<folder>/<name>.parquet` and check it against the declared schema.

    The check compares names and types exactly (column order aside) and fails rather
    than casting silently.  Only the declared columns are returned, in declared order.
    """
    declared = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


@dataclass(frozen=True)
class RawSources:
    """The six raw tables of one dataset."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    products: DataFrame
    stores: DataFrame
    supplies: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawSources":
        return cls(
            customers=read_source(spark, folder, "raw_customers"),
            orders=read_source(spark, folder, "raw_orders"),
            items=read_source(spark, folder, "raw_items"),
            products=read_source(spark, folder, "raw_products"),
            stores=read_source(spark, folder, "raw_stores"),
            supplies=read_source(spark, folder, "raw_supplies"),
        )

    def with_short_ids(self) -> "RawSources":
        """The same tables with ids of customers, orders and items as bytes (see `short_id`).

        For models that join and count by these ids and do not return them.
        """
        return replace(
            self, customers=with_short_ids(self.customers, "id"), orders=with_short_ids(self.orders, "id", "customer"),
            items=with_short_ids(self.items, "id", "order_id"))

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_customers": self.customers,
            "raw_orders": self.orders,
            "raw_items": self.items,
            "raw_products": self.products,
            "raw_stores": self.stores,
            "raw_supplies": self.supplies,
        }


def scan_raw_sources(raw: RawSources) -> DataFrame:
    """Rows and declared column count per source, every stored row counted."""
    parts = []
    for name, df in raw.by_name().items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("source_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(RAW_SCHEMAS[name].fields)).cast("bigint").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
