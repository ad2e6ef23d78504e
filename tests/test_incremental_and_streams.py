"""Incremental upkeep and streams: re-runs and restarts never lose or duplicate rows."""

import glob
import tempfile

from pyspark.sql import functions as F

from tests.builders import items_of, order, raw
from tillroll.plans import analytics, sales, validation
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.streams import read_raw_stream
from tillroll.streaming import sales as streaming_sales

ORDERS = [order("o1", "c1", "2024-01-01T09:00:00"), order("o2", "c2", "2024-04-01T09:00:00"),
          order("o3", "c1", "2024-04-02T09:00:00"), order("o1", "c1", "2024-01-01T09:00:00")]
ITEMS = items_of("o1", "A", "B") + items_of("o2", "C") + items_of("o3", "A") + items_of("o9", "A")


def _df(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_restart_emits_each_item_once(spark):
    r = raw(spark, ORDERS, ITEMS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run():
        items = read_raw_stream(spark, f"{root}/items", "raw_items")
        orders = read_raw_stream(spark, f"{root}/orders", "raw_orders")
        return streaming_sales.stream_sales_enriched(
            items, orders, r.products, r.stores, r.supplies, f"{root}/out", f"{root}/chk")

    _df(spark, "raw_items", ITEMS[:4]).coalesce(1).write.mode("append").parquet(f"{root}/items")
    _df(spark, "raw_orders", ORDERS[:2]).coalesce(1).write.mode("append").parquet(f"{root}/orders")
    first = run().count()
    _df(spark, "raw_items", ITEMS[4:] + ITEMS[:1]).coalesce(1).write.mode("append").parquet(f"{root}/items")
    _df(spark, "raw_orders", ORDERS[2:]).coalesce(1).write.mode("append").parquet(f"{root}/orders")
    final = run()
    assert first == 3
    assert _same(final, sales.sales_enriched(r))
    assert final.groupBy("item_id").count().where(F.col("count") > 1).count() == 0


def _arrivals(spark, root):
    """Three files of items and two of orders; some items come before their order."""
    for part in (ITEMS[4:], ITEMS[:2], ITEMS[2:4] + ITEMS[:1]):
        _df(spark, "raw_items", part).coalesce(1).write.mode("append").parquet(f"{root}/items")
    for part in (ORDERS[:2], ORDERS[2:]):
        _df(spark, "raw_orders", part).coalesce(1).write.mode("append").parquet(f"{root}/orders")


def _batches(checkpoint):
    return len(glob.glob(f"{checkpoint}/commits/[0-9]*"))


def _held_in_memory(checkpoint):
    """Partitions of streaming state, which a stream opens and saves with every batch."""
    return glob.glob(f"{checkpoint}/state/*/*")


def test_sales_stream_takes_waiting_files_together(spark):
    r = raw(spark, ORDERS, ITEMS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrivals(spark, root)
    for name, limit, batches in (("all", {}, 1), ("single", {"max_bytes_per_trigger": 1}, 3)):
        streams = [read_raw_stream(spark, f"{root}/{table}", f"raw_{table}", **limit) for table in ("items", "orders")]
        got = streaming_sales.stream_sales_enriched(
            *streams, r.products, r.stores, r.supplies, f"{root}/{name}", f"{root}/{name}-state")
        assert _same(got, sales.sales_enriched(r))
        assert _batches(f"{root}/{name}-state") == batches


def test_hourly_sales_stream_takes_waiting_files_together(spark):
    r = raw(spark, ORDERS, ITEMS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrivals(spark, root)
    got = streaming_sales.stream_store_hourly_sales(
        read_raw_stream(spark, f"{root}/items", "raw_items"), read_raw_stream(spark, f"{root}/orders", "raw_orders"),
        r.products, r.stores, r.supplies, f"{root}/out", f"{root}/state")
    assert _same(got, analytics.store_hourly_sales(sales.sales_enriched(r)))
    assert _batches(f"{root}/state") == 1
    assert not _held_in_memory(f"{root}/state")


def test_order_validation_stream_takes_waiting_files_together(spark):
    r = raw(spark, ORDERS, ITEMS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrivals(spark, root)
    r.stores.write.parquet(f"{root}/stores")
    stores = spark.read.parquet(f"{root}/stores")
    got = streaming_sales.stream_orders_quarantine(
        read_raw_stream(spark, f"{root}/orders", "raw_orders"), stores, f"{root}/out", f"{root}/state")
    clean, quarantine = validation.validate_orders(r.orders, r.stores)
    assert _same(got, quarantine)
    assert _same(spark.read.parquet(f"{root}/out/clean").drop("batch_id"), clean)
    assert _batches(f"{root}/state") == 1
    assert not _held_in_memory(f"{root}/state")
