"""Declared schemas of the six raw tables.  Money is integer cents; times are text."""

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

RAW_ORDERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("ordered_at", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("subtotal", T.LongType()),
    T.StructField("tax_paid", T.LongType()),
    T.StructField("order_total", T.LongType()),
])

RAW_ITEMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sku", T.StringType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("description", T.StringType()),
])

RAW_STORES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("opened_at", T.StringType()),
    T.StructField("tax_rate", T.DoubleType()),
])

RAW_SUPPLIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cost", T.LongType()),
    T.StructField("perishable", T.BooleanType()),
    T.StructField("sku", T.StringType()),
])

# Source name -> declared schema, in the order the sources are declared.
RAW_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_items": RAW_ITEMS,
    "raw_products": RAW_PRODUCTS,
    "raw_stores": RAW_STORES,
    "raw_supplies": RAW_SUPPLIES,
}

# Tables that are fixed-size catalogues rather than growing facts.  Their rows are
# bounded by the business (products on the menu, shops, bill-of-materials links).
CATALOGUES = ("raw_products", "raw_stores", "raw_supplies")
