"""Streaming jobs: enriched sales from item and order streams, hourly store sales that
absorb late rows, and order validation into clean and quarantine sinks.

All sinks are Parquet folders written with a checkpoint, so a stopped query restarts
from its last committed micro-batch without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.core import once_per_id
from tillroll.plans import analytics, staging, validation
from tillroll.plans.incremental import IncrementalSales


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from `checkpoint`)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _follow_sales(items_stream: DataFrame, orders_stream: DataFrame, job: IncrementalSales, checkpoint: str) -> None:
    """Give each micro-batch of both streams to `job`.

    An order may arrive any time after its items, so nothing may ever expire.  What has arrived is
    kept in the tables of `job` and joined like any other; a batch that is replayed after a stop
    rewrites its own folders.
    """
    item, order = F.struct(*items_stream.columns), F.struct(*orders_stream.columns)
    both = items_stream.select(item.alias("item"), F.lit(None).cast(orders_stream.schema).alias("order")).unionByName(
        orders_stream.select(F.lit(None).cast(items_stream.schema).alias("item"), order.alias("order")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        job.apply(batch_id, batch.where("item is not null").select("item.*"),
                  batch.where("`order` is not null").select("order.*"))

    _run(both.writeStream.foreachBatch(apply), checkpoint)


def stream_sales_enriched(
    items_stream: DataFrame,
    orders_stream: DataFrame,
    raw_products: DataFrame,
    raw_stores: DataFrame,
    raw_supplies: DataFrame,
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Append enriched sales to tables under `output`; returns the sales read back.

    An item is added once, when it and its order have both arrived, whichever came first.
    """
    job = IncrementalSales(items_stream.sparkSession, output, raw_products, raw_stores, raw_supplies)
    _follow_sales(items_stream, orders_stream, job, checkpoint)
    return job.sales_table()


def stream_store_hourly_sales(
    items_stream: DataFrame,
    orders_stream: DataFrame,
    raw_products: DataFrame,
    raw_stores: DataFrame,
    raw_supplies: DataFrame,
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Hourly sales per store by order time (whole UTC hours), absorbing late rows.

    Lateness is unbounded, so no watermark may close a window.  Late rows simply land in a later
    batch of the enriched sales under `output`, from which the current totals are taken.
    """
    return analytics.store_hourly_sales(stream_sales_enriched(
        items_stream, orders_stream, raw_products, raw_stores, raw_supplies, output, checkpoint))


def stream_orders_quarantine(
    orders_stream: DataFrame, raw_stores: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Validate orders as they arrive; each id goes once, at first arrival, to exactly one
    of `<output>/clean` and `<output>/quarantine`.  Returns the quarantine read back.

    Each micro-batch is written to folders named by its batch id with overwrite, so a
    replayed batch after a restart replaces its own output instead of duplicating it.  Orders
    that came before are known from the sinks themselves, so no state is held in memory.
    """
    spark = orders_stream.sparkSession

    def earlier(sink: str, batch_id: int) -> DataFrame:
        table = spark.read.schema("order_id string, batch_id bigint").parquet(f"{output}/{sink}")
        return table.where(F.col("batch_id") < batch_id).select(F.col("order_id").alias("id"))

    def write_both(batch: DataFrame, batch_id: int) -> None:
        arrived = once_per_id(batch)
        if batch_id > 0:
            seen = earlier("clean", batch_id).unionByName(earlier("quarantine", batch_id))
            arrived = arrived.join(seen, "id", "left_anti")
        tagged, rules = validation.order_rules(arrived, raw_stores)
        checked = tagged.withColumn("_reasons", validation.reasons_column(rules)).persist()
        staging.stg_orders(checked.where(F.col("_reasons").isNull()).select(*batch.columns)) \
            .write.mode("overwrite").parquet(f"{output}/clean/batch_id={batch_id}")
        checked.where(F.col("_reasons").isNotNull()).select(
            F.col("id").alias("order_id"), F.col("_reasons").alias("reasons")
        ).write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
        checked.unpersist()

    _run(orders_stream.writeStream.foreachBatch(write_both), checkpoint)
    return spark.read.parquet(f"{output}/quarantine").select("order_id", "reasons")
