"""How far each month's raw rows differ from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNTS = {"order_subtotal": "subtotal", "order_tax_paid": "tax_paid", "order_total": "order_total"}
COLUMN = ["table_name", "column_name"]
MONTH = [*COLUMN, "month"]
VALUE = ["text", "amount"]
# Amounts are put in order within stretches of this many dollars, which hold 1,000 values at most.
STRETCH = 10


def _values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per value: table and column, month, and the value as text or amount."""
    dated = orders.where("order_date is not null").withColumn("month", F.trunc("order_date", "month"))

    def value(name: str, text, amount):
        return F.struct(F.lit(name).alias("column_name"), text.cast("string").alias("text"),
                        amount.cast("decimal(18,2)").alias("amount"))

    none = F.lit(None)
    of_orders = dated.select(F.lit("raw_orders").alias("table_name"), "month", F.inline(F.array(
        value("customer", F.col("customer_id"), none), value("store_id", F.col("store_id"), none),
        *[value(name, none, F.col(column)) for column, name in AMOUNTS.items()])))
    of_items = items.join(dated.select("order_id", "month"), "order_id").select(
        F.lit("raw_items").alias("table_name"), "month", F.inline(F.array(value("sku", F.col("sku"), none))))
    return of_orders.unionByName(of_items)


def raw_data_drift(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each column's values with those of the calendar month before.

    Args:
        orders: staged orders with amounts, once per id.
        items: staged items, once per id.

    `distance` is 0 for months alike and 1 for months with nothing in common: for text, half the
    summed difference of the values' shares; for amounts, the largest difference between the
    shares of values up to any amount (Kolmogorov-Smirnov).  It is null if either month has no
    values.  Values are counted per month first, so a value that fills the table costs no more
    than a rare one.
    """
    counts = _values(orders, items).groupBy(*MONTH, *VALUE).agg(F.count(F.lit(1)).alias("_rows"))
    known = F.coalesce("text", F.col("amount").cast("string")).isNotNull()
    first = F.min("month").over(Window.partitionBy(*COLUMN, *VALUE))
    zero = F.lit(0).cast("bigint")

    def side(month, now, before, new):
        return F.struct(month.alias("month"), now.alias("_now"), before.alias("_before"), new.alias("_new"))

    # Each count stands in its own month and, as the earlier side, in the month after.
    is_new = (known & (F.col("month") == F.col("_first"))).cast("bigint")
    sides = counts.withColumn("_first", first).select(*COLUMN, *VALUE, F.inline(F.array(
        side(F.col("month"), F.col("_rows"), zero, is_new), side(F.add_months("month", 1), zero, F.col("_rows"), zero))))
    values = sides.groupBy(*MONTH, *VALUE).agg(*[F.sum(name).alias(name) for name in ("_now", "_before", "_new")])
    months = values.groupBy(*MONTH).agg(
        F.sum("_now").alias("row_count"), F.sum("_before").alias("_rows_before"), F.sum("_new").alias("new_values"),
        *[F.coalesce(F.sum(F.when(known, F.col(name))), zero).alias(f"{name}_known") for name in ("_now", "_before")],
    ).where("row_count > 0 and _rows_before > 0")

    # Differences of shares, as whole numbers over the product of both months' counts.
    whole = "decimal(38,0)"
    differences = values.where(known).join(months.select(*MONTH, "_now_known", "_before_known"), MONTH).withColumn(
        "_difference", (F.col("_now").cast("decimal(19,0)") * F.col("_before_known").cast("decimal(19,0)")
                        - F.col("_before").cast("decimal(19,0)") * F.col("_now_known").cast("decimal(19,0)")).cast(whole))
    texts = differences.where("text is not null").groupBy(*MONTH).agg(
        (F.sum(F.abs("_difference")).cast("double") / 2).alias("_apart"))

    amounts = differences.where("amount is not null").withColumn("_stretch", F.floor(F.col("amount") / STRETCH))
    earlier = Window.partitionBy(*MONTH).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = amounts.groupBy(*MONTH, "_stretch").agg(F.sum("_difference").cast(whole).alias("_sum")).withColumn(
        "_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(whole)).drop("_sum")
    within = F.sum("_difference").over(Window.partitionBy(*MONTH, "_stretch").orderBy("amount"))
    steps = amounts.withColumn("_within", within.cast(whole)).join(stretches, [*MONTH, "_stretch"]).groupBy(*MONTH).agg(
        F.max(F.abs(F.col("_within") + F.col("_earlier"))).cast("double").alias("_apart"))

    def null_share(rows: str, known_rows: str):
        return (F.col(rows) - F.col(known_rows)) / F.col(rows)

    return months.join(texts.unionByName(steps), MONTH, "left").select(
        "month", *COLUMN, "row_count",
        null_share("row_count", "_now_known").alias("null_share"),
        null_share("_rows_before", "_before_known").alias("previous_null_share"),
        "new_values",
        F.try_divide("_apart", F.col("_now_known").cast("double") * F.col("_before_known").cast("double")).alias("distance"))
