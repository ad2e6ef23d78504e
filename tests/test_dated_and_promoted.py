"""Price histories, promotion effects, return curves and drift on small made-up tables."""

import datetime as dt
from itertools import permutations

import pytest

from tests.builders import items_of, order, raw
from tillroll.plans import drift, returns, staging
from tillroll.plans.price_history import PERIODS, PriceHistory, fold_export, sales_at_dated_prices

JAN, MAR, JUN = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 6, 1)
# SKU -> price and cost in each export; B is missing from the second, C never has a cost.
EXPORTS = {JAN: {"A": (5, 1), "B": (4, 1), "C": (3, None)}, MAR: {"A": (6, 1), "C": (3, None)},
           JUN: {"A": (6, 1), "B": (4, 1), "C": (3, None)}}
HISTORY = {("A", JAN, MAR, 5), ("A", MAR, None, 6), ("B", JAN, MAR, 4), ("B", JUN, None, 4), ("C", JAN, None, 3)}


def rows_of(periods):
    return {(r["sku"], r["valid_from"], r["valid_to"], int(r["product_price"])) for r in periods.collect()}


def test_exports_may_arrive_in_any_order_and_twice(spark):
    for order_of_arrival in permutations([JAN, MAR, JUN]):
        periods, known = spark.createDataFrame([], PERIODS), set()
        for day in (*order_of_arrival, order_of_arrival[0]):
            prices = spark.createDataFrame([(sku, *values) for sku, values in EXPORTS[day].items()],
                                           "sku string, product_price int, total_supply_cost int").selectExpr(
                "sku", "cast(product_price as decimal(18,2)) product_price",
                "cast(total_supply_cost as decimal(18,2)) total_supply_cost")
            periods = fold_export(periods, prices, day, min((d for d in known if d > day), default=None))
            known.add(day)
        assert rows_of(periods) == HISTORY


def test_history_table_values_sales_by_day(spark, tmp_path):
    tables = raw(spark, [order("o1", "c", "2024-02-01T09:00:00"), order("o2", "c", "2024-04-01T09:00:00"),
                         order("o3", "c", None), order("o4", "c", "2023-12-31T09:00:00")],
                 [*items_of("o1", "A"), *items_of("o2", "A"), *items_of("o3", "A"), *items_of("o4", "A")])
    history = PriceHistory(spark, str(tmp_path / "prices"))
    dearer = tables.products.selectExpr("sku", "name", "type", "price + 100 as price", "description")
    history.fold(MAR, dearer, tables.supplies)
    history.fold(JAN, tables.products, tables.supplies)
    before = history.periods().collect()
    history.fold(MAR, dearer, tables.supplies)
    assert sorted(history.periods().collect()) == sorted(before)
    sold = staging.items_once(tables.items).join(staging.orders_once(tables.orders), "order_id")
    got = {r["item_id"]: (r["valid_from"], r["product_price"]) for r in sales_at_dated_prices(sold, history.periods()).collect()}
    assert got == {"o1-0": (JAN, 5), "o2-0": (MAR, 6), "o3-0": (None, None), "o4-0": (None, None)}


def sales_rows(spark, units):
    """Sales of one SKU: store -> units in the days before and from 1 July 2025."""
    days = (dt.date(2025, 6, 20), dt.date(2025, 7, 10))
    return spark.createDataFrame([(store, "A", day) for store, counts in units.items()
                                  for day, count in zip(days, counts) for _ in range(count)],
                                 "store_id string, sku string, order_date date")


def test_return_curve_counts_open_waits_as_long_as_they_last(spark):
    """A comes back after 2 days, B's buyer never does, and the third wait is open for 1 day."""
    tables = raw(spark, [order("o1", "a", "2024-01-01T09:00:00"), order("o2", "a", "2024-01-03T09:00:00"),
                         order("o3", "b", "2024-01-01T09:00:00"), order("o4", None, "2024-01-04T09:00:00")],
                 [*items_of("o1", "A", "A"), *items_of("o2", "A"), *items_of("o3", "A", "B")])
    curve = returns.product_return_curve(staging.orders_once(tables.orders), staging.items_once(tables.items),
                                         staging.stg_products(tables.products))
    assert [tuple(r)[0::3] + (r["at_risk"], r["returned"]) for r in curve.collect()] == [("A", 2, 0.5, 2, 1)]


def test_drift_reports_a_changed_column_and_no_other(spark):
    """In March all amounts are a hundredfold, as if a till sent other units; the rest stays."""
    orders = [order(f"{month}-{n}", f"c{n}", f"2024-0{month}-05T10:00:00", subtotal=(100 + n) * (100 if month == 3 else 1))
              for month in (1, 2, 3) for n in range(20)]
    tables = raw(spark, orders, [row for o in orders for row in items_of(o[0], "A")])
    found = {(r["month"].month, r["column_name"]): r for r in drift.raw_data_drift(
        staging.orders_once(tables.orders), staging.items_once(tables.items)).collect()}
    assert len(found) == 12
    assert {key for key, r in found.items() if r["distance"]} == {(3, "subtotal"), (3, "order_total")}
    assert found[3, "subtotal"]["distance"] == 1 and found[3, "subtotal"]["new_values"] == 20
