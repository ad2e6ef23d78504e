"""Dated prices and supply costs, kept from successive exports of the whole catalogue.

The history is a table with one row per SKU and unbroken period of equal price and cost.  An
export holds from its date until that of the next known one, so folding one in replaces what
the table says for that stretch of time, and nothing else.  Exports may therefore arrive in any
order, or twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import MONEY
from tillroll.plans import sales, staging
from tillroll.sources.sinks import publications, write_version

PERIODS = f"sku string, valid_from date, valid_to date, product_price {MONEY}, total_supply_cost {MONEY}"


def catalogue_prices(raw_products: DataFrame, raw_supplies: DataFrame) -> DataFrame:
    """Price and summed supply cost of every product of an export; no supplies give a null cost."""
    products = staging.stg_products(raw_products).select("sku", "product_price").distinct()
    return products.join(sales.product_unit_cost(raw_supplies), "sku", "left")


def join_periods(periods: DataFrame) -> DataFrame:
    """Make one row of periods that follow each other without a gap at equal price and cost."""
    by_sku = Window.partitionBy("sku").orderBy("valid_from")

    def before(column: str):
        return F.lag(column).over(by_sku)

    goes_on = (before("valid_to") == F.col("valid_from")) \
        & before("product_price").eqNullSafe(F.col("product_price")) \
        & before("total_supply_cost").eqNullSafe(F.col("total_supply_cost"))
    marked = periods.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    return marked.withColumn("_period", F.sum("_starts").over(by_sku)).groupBy(
        "sku", "_period", "product_price", "total_supply_cost").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"),
    ).select("sku", "valid_from", "valid_to", "product_price", "total_supply_cost")


def fold_export(periods: DataFrame, prices: DataFrame, start: dt.date, end: dt.date | None) -> DataFrame:
    """The history after an export that holds from `start` up to `end` (null: until further notice)."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    earlier = periods.where(F.col("valid_from") < first).withColumn(
        "valid_to", F.least("valid_to", first))
    later = periods.where(F.coalesce(F.col("valid_to") > last, last.isNotNull())).withColumn(
        "valid_from", F.greatest("valid_from", last))
    current = prices.select("sku", first.alias("valid_from"), last.alias("valid_to"),
                            "product_price", "total_supply_cost")
    return join_periods(earlier.unionByName(later).unionByName(current))


class PriceHistory:
    """The history table under `location`; every change is published as a whole new version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def _latest(self, name: str, schema: str) -> DataFrame:
        versions = [v["version"] for v in publications(self.spark, self.location) if v["model_name"] == name]
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(versions[-1])

    def periods(self) -> DataFrame:
        """sku, valid_from, valid_to (exclusive; null if still in force), price and cost."""
        return self._latest("price_history", PERIODS)

    def fold(self, exported: dt.date, raw_products: DataFrame, raw_supplies: DataFrame) -> None:
        """Fold in the export of one date.

        The date is recorded first: a run that stops in between leaves the prices as they were,
        and folding the same export again completes it.
        """
        known = {row["exported"] for row in self._latest("export_dates", "exported date").collect()}
        if exported not in known:
            dates = self.spark.createDataFrame([(d,) for d in sorted(known | {exported})], "exported date")
            write_version(dates.coalesce(1), "export_dates", self.location)
        end = min((d for d in known if d > exported), default=None)
        prices = catalogue_prices(raw_products, raw_supplies)
        write_version(fold_export(self.periods(), prices, exported, end).coalesce(1), "price_history", self.location)


def sales_at_dated_prices(sold: DataFrame, periods: DataFrame) -> DataFrame:
    """Every sold unit with the price, cost and profit in force on its day, and since when.

    These are null if the day is unknown or no catalogue then listed the SKU.
    """
    units = sold.select("item_id", "store_id", "sku", "order_date")
    prices = periods.withColumnRenamed("sku", "_sku")
    in_force = (F.col("sku") == F.col("_sku")) & (F.col("order_date") >= F.col("valid_from")) \
        & F.coalesce(F.col("order_date") < F.col("valid_to"), F.lit(True))
    return units.join(prices, in_force, "left").select(
        *units.columns, "valid_from", "product_price", "total_supply_cost",
        (F.col("product_price") - F.col("total_supply_cost")).cast(MONEY).alias("gross_profit"))
