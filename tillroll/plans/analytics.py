"""Sales analytics over sales_enriched: daily product sales, margins by type, store
comparisons, perishability, monthly mix and promotion windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import MONEY, ratio_dec9


def product_sales_daily(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_date", "store_id", "sku").agg(
        F.first("product_type").alias("product_type"),
        F.count(F.lit(1)).cast("bigint").alias("units_sold"),
        F.sum("product_price").cast(MONEY).alias("revenue"),
        F.sum("gross_profit").cast(MONEY).alias("gross_profit"),
    ).select("order_date", "store_id", "sku", "product_type", "units_sold", "revenue", "gross_profit")


def margin_by_product_type(sales: DataFrame) -> DataFrame:
    costed = F.col("gross_profit").isNotNull()
    agg = sales.groupBy("product_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("units_sold"),
        F.sum("product_price").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("product_price"))), F.lit(0)).cast(MONEY).alias(
            "costed_revenue"
        ),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY).alias("gross_profit"),
    )
    margin = ratio_dec9(F.col("gross_profit"), F.col("costed_revenue"))
    w = Window.orderBy(F.col("gross_margin_percentage").desc_nulls_last())
    return agg.withColumn("gross_margin_percentage", margin).withColumn(
        "margin_rank", F.rank().over(w).cast("bigint")
    )


def store_profit_vs_revenue(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("store_id").agg(
        F.first("store_name").alias("store_name"),
        F.count(F.lit(1)).cast("bigint").alias("units_sold"),
        F.sum("product_price").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY).alias("gross_profit"),
    )
    by_revenue = Window.orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    by_profit = Window.orderBy(F.col("gross_profit").desc(), F.col("store_id").asc())
    return agg.select(
        "store_id", "store_name", "units_sold", "revenue", "gross_profit",
        ratio_dec9(F.col("gross_profit"), F.col("revenue")).alias("gross_margin_percentage"),
        F.row_number().over(by_revenue).cast("bigint").alias("revenue_rank"),
        F.row_number().over(by_profit).cast("bigint").alias("profit_rank"),
    )


def profit_by_perishability(sales: DataFrame, products: DataFrame) -> DataFrame:
    flags = products.select("sku", "has_perishable_supply")
    agg = sales.join(flags, "sku", "left").groupBy("has_perishable_supply").agg(
        F.count(F.lit(1)).cast("bigint").alias("units_sold"),
        F.sum("product_price").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY).alias("gross_profit"),
    )
    total = F.sum("gross_profit").over(Window.partitionBy())
    return agg.withColumn(
        "share_of_profit", F.try_divide(F.col("gross_profit").cast("double"), total.cast("double"))
    )


def product_mix_monthly(sales: DataFrame) -> DataFrame:
    agg = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("store_id", F.trunc("order_date", "month").alias("month_start"), "product_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("units_sold"))
    )
    total = F.sum("units_sold").over(Window.partitionBy("store_id", "month_start"))
    return agg.withColumn("share_of_month_units", F.col("units_sold").cast("double") / total.cast("double"))


def promotion_before_after(
    sales: DataFrame,
    recommended: DataFrame,
    start: dt.date = dt.date(2025, 7, 1),
    days: int = 28,
) -> DataFrame:
    """Units and revenue per (store, SKU) in equal windows before and after `start`."""
    d = F.lit(start)
    before = (F.col("order_date") >= F.date_sub(d, days)) & (F.col("order_date") < d)
    after = (F.col("order_date") >= d) & (F.col("order_date") < F.date_add(d, days))
    windowed = sales.where(before | after)
    agg = windowed.groupBy("store_id", "sku").agg(
        F.count_if(before).cast("bigint").alias("units_before"),
        F.count_if(after).cast("bigint").alias("units_after"),
        F.coalesce(F.sum(F.when(before, F.col("product_price"))), F.lit(0)).cast(MONEY).alias("revenue_before"),
        F.coalesce(F.sum(F.when(after, F.col("product_price"))), F.lit(0)).cast(MONEY).alias("revenue_after"),
    )
    flags = recommended.select("store_id", "sku").distinct().withColumn("_rec", F.lit(True))
    out = agg.join(flags, ["store_id", "sku"], "left")
    change = (F.col("units_after") - F.col("units_before")).cast("bigint")
    return out.select(
        "store_id", "sku", "units_before", "units_after", "revenue_before", "revenue_after",
        change.alias("unit_change"),
        F.try_divide(change.cast("double"), F.nullif(F.col("units_before"), F.lit(0)).cast("double")).alias(
            "pct_unit_change"
        ),
        F.coalesce(F.col("_rec"), F.lit(False)).alias("is_recommended"),
    )


def store_hourly_sales(sales: DataFrame) -> DataFrame:
    """Batch form of the hourly store sales: sold units grouped by whole UTC hour."""
    timed = sales.where(F.col("ordered_at").isNotNull())
    return timed.groupBy("store_id", F.window("ordered_at", "1 hour").alias("w")).agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("units_sold"),
        F.sum("product_price").cast(MONEY).alias("revenue"),
    ).select(
        "store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "orders", "units_sold", "revenue",
    )
