"""Models refreshed batch by batch equal models built from all rows; all rows are made up."""

import random
import tempfile

import pytest

from tests.builders import  raw
from tillroll.plans import funnel, recommendations, sales
from tillroll.session import plain_unions
from tillroll.sources.schemas import RAW_SCHEMAS


def frames(spark, batches):
    return [(str(i), spark.createDataFrame(items, RAW_SCHEMAS["raw_items"]), spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"]))
            for i, (orders, items) in enumerate(batches)]


def received(spark, batches):
    return raw(spark, [row for orders, _ in batches for row in orders], [row for _, items in batches for row in items])


def test_baskets_of_old_and_new_items_meet_in_shuffle_joins(spark):
    def written(df):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        df.write.mode("overwrite").parquet(folder)
        return spark.read.parquet(folder)

    def items(count):
        return written(spark.range(count).selectExpr("string(id) item_id", "string(id % 2000) order_id", "'A' sku"))

    menu = written(spark.createDataFrame([("A",)], "sku string"))
    pairs = written(spark.range(2000).selectExpr("string(id) earlier", "string((id + 1) % 2000) later"))
    both = pairs.selectExpr("explode(array(earlier, later)) order_id")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "2k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "2k",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        with plain_unions(spark):
            lines = funnel.basket_lines(items(40000).unionByName(items(200)).join(both, "order_id", "left_semi"), menu)
            assert pairs.join(lines.selectExpr("order_id earlier", "sku"), "earlier").join(
                lines.selectExpr("order_id later", "sku next_sku"), "later").count() == 2000
    finally:
        for key in changed:
            spark.conf.unset(key)
