"""Full model build: every staging, intermediate and mart model in dependency order,
each published as a named table and read back by the models after it, then all
declared data checks.

Reading each model back from its published table cuts the lineage, so a lost
executor recomputes at most one model, and a stopped build can resume from the first
model that was not completely written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from tillroll.functions import with_full_ids, with_short_ids
from tillroll.operators.core import once_per_id
from tillroll.plans import funnel, quality, recommendations, sales, staging, supply
from tillroll.sources.raw import RawSources
from tillroll.sources.sinks import name_version, publications, publish_model, write_version

# Published models in build order.
MODEL_ORDER = [
    "stg_customers", "stg_orders", "stg_items", "stg_products", "stg_stores", "stg_supplies",
    "sales_enriched", "product_funnel_transitions", "store_supply_usage",
    "store_product_performance", "product_funnel", "store_product_pair_recommendations",
    "store_supply_distribution",
]
REPORT = "data_quality_report"


def _builders(raw: RawSources, get: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    # Ids are moved as bytes, and one shuffle by order removes copies and serves the joins.
    def orders_once():
        orders = get("stg_orders").drop("order_subtotal", "order_tax_paid", "order_total")
        return once_per_id(with_short_ids(orders, "order_id", "customer_id").repartition("order_id"))

    def items_once():
        items = get("stg_items").where("order_id is not null")
        return once_per_id(with_short_ids(items, "item_id", "order_id").repartition("order_id"))

    def sales_enriched():
        sold = sales.enrich_items(
            items_once(), orders_once(), get("stg_products"), get("stg_stores"),
            sales.product_unit_cost_from(get("stg_supplies")),
        )
        return with_full_ids(sold, "item_id", "order_id", "customer_id")

    def transitions():
        products = get("stg_products")
        t = funnel.transitions_from(orders_once(), items_once(), products)
        return with_full_ids(funnel.with_product_names(t, products).select(*funnel.TRANSITION_COLUMNS),
                             "customer_id", "previous_order_id", "next_order_id")

    def recommended():
        return recommendations.recommended_products_from(get("store_product_pair_recommendations"))

    return {
        "stg_customers": lambda: staging.stg_customers(raw.customers),
        "stg_orders": lambda: staging.stg_orders(raw.orders),
        "stg_items": lambda: staging.stg_items(raw.items),
        "stg_products": lambda: staging.stg_products(raw.products),
        "stg_stores": lambda: staging.stg_stores(raw.stores),
        "stg_supplies": lambda: staging.stg_supplies(raw.supplies),
        "sales_enriched": sales_enriched,
        "product_funnel_transitions": transitions,
        "store_supply_usage": lambda: supply.store_supply_usage_from(
            get("sales_enriched"), get("stg_supplies")
        ),
        "store_product_performance": lambda: sales.store_product_performance_from(
            get("sales_enriched")
        ),
        "product_funnel": lambda: funnel.product_funnel_from(
            with_short_ids(get("product_funnel_transitions"), "customer_id"), get("stg_products")
        ),
        "store_product_pair_recommendations": lambda: (
            recommendations.store_product_pair_recommendations_from(
                get("store_product_performance"), get("product_funnel")
            )
        ),
        "store_supply_distribution": lambda: supply.store_supply_distribution_from(
            get("sales_enriched"), get("stg_supplies"), recommended(), True
        ),
    }


def _unfinished(spark: SparkSession, location: str) -> dict[str, Row]:
    """Models that a stopped build published; a build ends with its data-quality report."""
    found: dict[str, Row] = {}
    for record in publications(spark, location):
        if record["model_name"] == REPORT:
            found = {}
        else:
            found[record["model_name"]] = record
    return found


def full_model_build(
    spark: SparkSession, raw: RawSources, dataset: str, location: str, resume: bool = True
) -> DataFrame:
    """Build and publish all models, then the data-quality report.

    With `resume`, a build under `location` that was stopped goes on from its first
    unpublished model; after a finished one, or without `resume`, every model is built anew.
    Models read the versions of their own build, so other builds that use the same names
    never mix in.  Returns (model_name, row_count) per model.
    """
    built = _unfinished(spark, location) if resume else {}

    def get(name: str) -> DataFrame:
        return spark.read.parquet(built[name]["version"])

    builders = _builders(raw, get)
    for name in MODEL_ORDER:
        if name not in built:
            built[name] = write_version(builders[name](), name, location)
        name_version(spark, built[name], dataset)

    models = {name: get(name) for name in MODEL_ORDER}
    report = quality.data_quality_report(models, models["product_funnel_transitions"])
    publish_model(report, REPORT, dataset, location)
    return spark.createDataFrame(
        [(name, built[name]["row_count"]) for name in MODEL_ORDER], "model_name string, row_count bigint"
    )
