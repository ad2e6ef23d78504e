"""Learned recommendation weights and stock levels on small made-up tables."""

import datetime as dt

import pytest

from tests.builders import SUPPLIES, raw
from tillroll.plans import staging, supply


def test_stock_covers_the_share_of_days_asked_for(spark):
    """Bread is used 1 to 7 times on the days of each of 8 equal weeks, and milk never."""
    last = dt.date(2025, 3, 2)
    sold = [("s1", "Store One", "C", "charlie", last - dt.timedelta(n)) for n in range(56) for _ in range(n % 7 + 1)]
    sold += [("s1", "Store One", "C", "charlie", last + dt.timedelta(1))] * 50
    sales = spark.createDataFrame(sold, "store_id string, store_name string, sku string, product_name string, order_date date")
    stocked = spark.createDataFrame([("s1", "Store One", "bread", "bread"), ("s1", "Store One", "milk", "milk")],
                                    "store_id string, store_name string, supply_id string, supply_name string")
    supplies = staging.stg_supplies(raw(spark, [], [], supplies=SUPPLIES, customers=[]).supplies)

    def stock(level):
        rows = supply.supply_stock_levels(stocked, sales, supplies, last, level).collect()
        assert len(rows) == 28 and all(r["stock_units"] == 0 for r in rows if r["supply_id"] == "milk")
        return {r["plan_date"]: r["stock_units"] for r in rows if r["supply_id"] == "bread"}

    usual, safer = stock(0.5), stock(0.95)
    assert usual == {last + dt.timedelta(n): (-n) % 7 + 1 for n in range(1, 15)}
    assert all(safer[day] >= usual[day] for day in usual)
