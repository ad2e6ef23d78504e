"""tillroll: retail analytics for a chain of coffee-and-toasted-sandwich shops, on Spark.

From raw exports of orders, sold items, products, stores, customers and the bill of
materials, the library builds staged tables, item-level unit economics, next-purchase
funnels, scored product-pair promotions, the supplies those promotions depend on,
reports and data-quality checks.  Every model is a plain function from DataFrames to a
DataFrame, so Catalyst plans the whole chain; `tillroll.jobs` wraps each model as a job
that reads a folder of raw Parquet tables.
"""

__all__ = ["jobs"]
