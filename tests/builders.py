"""Small raw tables built in tests.  All ids, names and amounts are made up."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.sources.raw import RawSources
from tillroll.sources.schemas import RAW_SCHEMAS

MENU = [
    ("A", "alpha ", "beverage", 500, None),
    ("B", "bravo", "beverage", 400, None),
    ("C", "charlie", "jaffle", 1200, None),
    ("D", "delta", "jaffle", 0, None),
    ("M", "mug", "merch", 900, None),
]
STORES = [("s1", "Store One", "2020-01-01T00:00:00", 0.0625), ("s2", "Store Two", "2020-01-01 00:00:00", None)]
SUPPLIES = [
    ("cup", "cup", 10, False, "A"),
    ("cup", "cup", 10, False, "B"),
    ("milk", "milk", 25, True, "A"),
    ("milk", "milk", 25, True, "A"),
    ("bread", "bread", 50, True, "C"),
    ("bread", "bread", 50, True, "D"),
    ("box", "box", 5, None, "M"),
]


def raw(spark: SparkSession, orders, items, products=MENU, stores=STORES, supplies=SUPPLIES,
        customers=None) -> RawSources:
    customers = customers if customers is not None else sorted(
        {(o[1], f"name {o[1]}") for o in orders if o[1] is not None}
    )

    def df(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawSources(
        customers=df("raw_customers", customers),
        orders=df("raw_orders", orders),
        items=df("raw_items", items),
        products=df("raw_products", products),
        stores=df("raw_stores", stores),
        supplies=df("raw_supplies", supplies),
    )


def order(oid, customer, at, store="s1", subtotal=0, tax=0):
    return (oid, customer, at, store, subtotal, tax, subtotal + tax)


def items_of(oid, *skus):
    return [(f"{oid}-{n}", oid, sku) for n, sku in enumerate(skus)]
