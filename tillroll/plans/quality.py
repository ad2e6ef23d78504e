"""Data-quality checks over raw tables and built models.

Each check evaluates all of its declarations in one aggregate pass per table and
returns one row per declaration, so a failure never hides the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns each model declares required (not null), in declaration order.
NOT_NULL_DECLARATIONS = {
    "sales_enriched": [
        "store_id", "store_name", "tax_rate", "order_id", "customer_id", "item_id", "sku",
        "product_name", "product_price", "total_supply_cost", "gross_profit",
        "gross_margin_percentage", "tax_adjusted_customer_price",
    ],
    "product_funnel_transitions": [
        "customer_id", "previous_order_id", "next_order_id", "previous_product_sku",
        "next_product_sku",
    ],
    "store_supply_usage": [
        "store_id", "store_name", "item_id", "sku", "supply_id", "supply_name", "supply_cost",
        "estimated_supply_unit_count",
    ],
    "store_product_performance": [
        "store_id", "store_name", "tax_rate", "sku", "product_name", "units_sold", "revenue",
        "gross_profit", "gross_margin_percentage",
    ],
    "product_funnel": ["previous_product_sku", "next_product_sku", "transition_count"],
    "store_product_pair_recommendations": [
        "store_id", "store_name", "previous_product_sku", "previous_product_name",
        "next_product_sku", "next_product_name", "promotion_pair_type", "transition_count",
        "previous_product_gross_profit", "previous_product_gross_margin_percentage",
        "next_product_gross_profit", "next_product_gross_margin_percentage",
        "recommendation_score", "recommendation_rank",
    ],
    "store_supply_distribution": [
        "store_id", "store_name", "supply_id", "supply_name", "estimated_supply_units_used",
        "estimated_supply_cost", "store_supply_usage_rank",
    ],
}

# Row-level expressions a model declares true; a null result passes.
EXPRESSION_DECLARATIONS = [
    ("product_funnel", "transition_count > 0"),
    ("store_product_pair_recommendations", "recommendation_rank between 1 and 3"),
]

NO_TRANSITIONS_MESSAGE = "No customer product-to-next-order transitions were found"


def check_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model_name, column_name, failures, passed) for every not-null declaration."""
    parts = []
    for model, columns in NOT_NULL_DECLARATIONS.items():
        counts = models[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        stacked = counts.select(
            F.lit(model).alias("model_name"),
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
                for c in columns
            ])),
        )
        parts.append(stacked)
    out = _union(parts)
    return out.withColumn("passed", F.col("failures") == 0)


def check_expression_is_true(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model_name, expression, failures, passed); rows where the expression is false fail."""
    parts = [
        models[model].agg(F.count_if(~F.expr(expression)).cast("bigint").alias("failures"))
        .select(F.lit(model).alias("model_name"), F.lit(expression).alias("expression"), "failures")
        for model, expression in EXPRESSION_DECLARATIONS
    ]
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def check_transitions_present(transitions: DataFrame) -> DataFrame:
    """One failure row when there is no transition at all, otherwise no rows.

    Only whether one row exists matters, so the scan stops at the first transition.
    """
    found = transitions.limit(1).agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") == 0).select(F.lit(NO_TRANSITIONS_MESSAGE).alias("failure_reason"))


def data_quality_report(models: Mapping[str, DataFrame], transitions: DataFrame) -> DataFrame:
    """All declared checks: not-null, expressions and transitions-present, one row each."""
    not_null = check_not_null(models).select(
        "model_name", F.lit("not_null").alias("check_name"), "column_name", "failures"
    )
    expressions = check_expression_is_true(models).select(
        "model_name", F.lit("expression_is_true").alias("check_name"),
        F.col("expression").alias("column_name"), "failures",
    )
    present = check_transitions_present(transitions).agg(
        F.count(F.lit(1)).cast("bigint").alias("failures")
    ).select(
        F.lit("product_funnel_transitions").alias("model_name"),
        F.lit("transitions_present").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        "failures",
    )
    return _union([not_null, expressions, present]).withColumn("passed", F.col("failures") == 0)


def duplicate_keys(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key values (non-null in every part) held by more than one row, and the extra rows."""
    complete = df.where(_all_not_null(key))
    per_key = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        "duplicate_keys", "extra_rows",
        (F.col("duplicate_keys") == 0).alias("passed"),
    )


def check_unique_keys(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    return _union([duplicate_keys(df, name, key) for name, df, key in tables])


def check_accepted_values(products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Catalogue values outside their accepted sets, with how many rows hold each."""
    types = (
        products.where(~F.coalesce(F.col("type").isin("beverage", "jaffle"), F.lit(False)))
        .groupBy("type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit("raw_products").alias("table_name"), F.lit("type").alias("column_name"),
                F.col("type").alias("value"), "rows")
    )
    shelf = (
        supplies.where(F.col("perishable").isNull())
        .groupBy("perishable").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit("raw_supplies").alias("table_name"), F.lit("perishable").alias("column_name"),
                F.col("perishable").cast("string").alias("value"), "rows")
    )
    return types.unionByName(shelf)


# Declared relations between raw tables: (child table, child column, parent table, parent column).
RELATIONS = [
    ("raw_orders", "customer", "raw_customers", "id"),
    ("raw_orders", "store_id", "raw_stores", "id"),
    ("raw_items", "order_id", "raw_orders", "id"),
    ("raw_items", "sku", "raw_products", "sku"),
    ("raw_supplies", "sku", "raw_products", "sku"),
]


def check_referential_integrity(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows (and distinct values) whose non-null reference has no parent row.

    References are first counted per distinct value (a map-side combined aggregate, so
    a value held by a third of all rows collapses early); only those distinct values
    meet the parent keys in a left anti join.
    """
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        keys = raw[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        refs = (
            raw[child].select(F.col(ccol).alias("_k")).where(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.count(F.lit(1)).alias("_rows"))
        )
        orphans = refs.join(keys, "_k", "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
            ).select(
                F.lit(f"{child}.{ccol} -> {parent}.{pcol}").alias("relation"),
                "orphan_rows", "orphan_values",
                (F.col("orphan_rows") == 0).alias("passed"),
            )
        )
    return _union(parts)


def check_supply_consistency(raw_supplies: DataFrame) -> DataFrame:
    """Per supply id: one name, cost and shelf-life flag, and no repeated links."""
    agg = raw_supplies.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("link_rows"),
        F.countDistinct("sku").cast("bigint").alias("distinct_skus"),
        F.countDistinct("name").cast("bigint").alias("distinct_names"),
        F.countDistinct("cost").cast("bigint").alias("distinct_costs"),
        F.size(F.collect_set(F.coalesce(F.col("perishable").cast("string"), F.lit("null"))))
        .cast("bigint").alias("distinct_perishable"),
    )
    return agg.select(
        F.col("id").alias("supply_id"), "link_rows", "distinct_skus", "distinct_names",
        "distinct_costs", "distinct_perishable",
        ((F.col("distinct_names") == 1) & (F.col("distinct_costs") == 1)
         & (F.col("distinct_perishable") == 1) & (F.col("link_rows") == F.col("distinct_skus")))
        .alias("is_consistent"),
    )


def _all_not_null(columns: Sequence[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
