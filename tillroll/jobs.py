"""Jobs: one function per query, each taking a SparkSession and the folder holding the
raw Parquet tables (`raw_orders.parquet`, ...), and returning the result DataFrame.

Jobs compose the model functions in `tillroll.plans`; nothing here is evaluated until
the caller acts on the returned DataFrame, except where a job must write tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import order_date_of, with_full_ids
from tillroll.plans import (
    analytics,
    approximate,
    baskets,
    build,
    customers,
    dimensions,
    drift,
    funnel,
    learned_weights,
    predictive,
    promotions,
    quality,
    recommendations,
    reports,
    returns,
    sales,
    staging,
    supply,
    transition_rank,
    validation,
)
from tillroll.session import checkpoint_root, stored, work_folder
from tillroll.sources import sinks
from tillroll.sources.raw import RawSources, scan_raw_sources as _scan
from tillroll.sources.schemas import RAW_SCHEMAS


def _raw(spark: SparkSession, folder: str) -> RawSources:
    return RawSources.from_folder(spark, folder)


# Models that several others read when recommendations are built and used together with sales.
SHARED = ("sales", "performance", "funnel", "recommendations")


class Models:
    """Lazily built models of one dataset, each built once and shared by later models.

    With `store`, the models named in `shared` are written to the work folder when first asked
    for; all others become part of the plans that read them.
    """

    def __init__(self, raw: RawSources, store: bool = False, shared: Collection[str] = SHARED):
        self.raw = raw
        self._stored = shared if store else ()
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = stored(build(), name) if name in self._stored else build()
        return self._cache[name]

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: staging.stg_products(self.raw.products))

    @property
    def supplies(self) -> DataFrame:
        return self._get("supplies", lambda: staging.stg_supplies(self.raw.supplies))

    @property
    def orders(self) -> DataFrame:
        """Orders without their amounts."""
        return self._get("orders", lambda: staging.orders_once(self.raw.orders, amounts=False))

    @property
    def order_amounts(self) -> DataFrame:
        """Orders with their amounts."""
        return self._get("order_amounts", lambda: staging.orders_once(self.raw.orders))

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: staging.items_once(self.raw.items))

    @property
    def sales(self) -> DataFrame:
        return self._get("sales", lambda: sales.sales_enriched(self.raw))

    @property
    def performance(self) -> DataFrame:
        return self._get(
            "performance", lambda: sales.store_product_performance_from(self.sales)
        )

    @property
    def transitions(self) -> DataFrame:
        return self._get(
            "transitions",
            lambda: funnel.transitions_from(self.orders, self.items, self.products)
        )

    @property
    def funnel(self) -> DataFrame:
        return self._get(
            "funnel", lambda: funnel.product_funnel_from(self.transitions, self.products)
        )

    @property
    def recommendations(self) -> DataFrame:
        return self._get(
            "recommendations",
            lambda: recommendations.store_product_pair_recommendations_from(
                self.performance, self.funnel
            )
        )

    @property
    def recommended_products(self) -> DataFrame:
        return self._get(
            "recommended_products",
            lambda: recommendations.recommended_products_from(self.recommendations),
        )

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dimensions.dim_product(self.raw))

    @property
    def store_supply_usage(self) -> DataFrame:
        return self._get(
            "store_supply_usage", lambda: supply.store_supply_usage_from(self.sales, self.supplies)
        )

    def named_models(self) -> dict[str, DataFrame]:
        """The seven checked models by name."""
        return {
            "sales_enriched": self.sales,
            "product_funnel_transitions": funnel.with_product_names(
                self.transitions, self.products
            ).select(*funnel.TRANSITION_COLUMNS),
            "store_supply_usage": self.store_supply_usage,
            "store_product_performance": self.performance,
            "product_funnel": self.funnel,
            "store_product_pair_recommendations": self.recommendations,
            "store_supply_distribution": self.supply_distribution(True),
        }

    def supply_distribution(self, perishable_only: bool = True) -> DataFrame:
        return self._get(
            f"supply_distribution_{perishable_only}",
            lambda: supply.store_supply_distribution_from(
                self.sales, self.supplies, self.recommended_products, perishable_only
            ),
        )


def models(spark: SparkSession, folder: str, store: bool = False, shared: Collection[str] = SHARED) -> Models:
    return Models(_raw(spark, folder), store, shared)


def models_by_short_ids(spark: SparkSession, folder: str, store: bool = False,
                        shared: Collection[str] = SHARED) -> Models:
    """Models for results without ids of customers, orders or items, which are kept as bytes."""
    return Models(_raw(spark, folder).with_short_ids(), store, shared)


# --- sources and staging -------------------------------------------------------------

def scan_raw_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and declared columns of each of the six raw sources."""
    return _scan(_raw(spark, folder))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_customers(_raw(spark, folder).customers)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_orders(_raw(spark, folder).orders)


def stg_items(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_items(_raw(spark, folder).items)


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_products(_raw(spark, folder).products)


def stg_stores(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_stores(_raw(spark, folder).stores)


def stg_supplies(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_supplies(_raw(spark, folder).supplies)


# --- core models ---------------------------------------------------------------------

def product_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_unit_cost(_raw(spark, folder).supplies)


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).sales


def store_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return models_by_short_ids(spark, folder).performance


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.customer_order_sequence(_raw(spark, folder))


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.order_baskets(_raw(spark, folder))


def product_funnel_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.product_funnel_transitions(_raw(spark, folder))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return models_by_short_ids(spark, folder).funnel


def store_product_pair_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models_by_short_ids(spark, folder).recommendations


def store_pair_scores_all(spark: SparkSession, folder: str) -> DataFrame:
    m = models_by_short_ids(spark, folder)
    return recommendations.store_pair_scores_all(m.performance, m.funnel)


def recommended_products(spark: SparkSession, folder: str) -> DataFrame:
    return models_by_short_ids(spark, folder).recommended_products


def store_supply_usage(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).store_supply_usage


def store_supply_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return models_by_short_ids(spark, folder).supply_distribution(True)


def supply_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return supply.supply_usage_daily_from(m.sales, m.supplies)


# --- reports -------------------------------------------------------------------------

def report_pair_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_pair_leaderboard(models_by_short_ids(spark, folder).recommendations)


def report_recommended_perishables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_recommended_supplies(models_by_short_ids(spark, folder).supply_distribution(True))


def report_recommended_supplies_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_recommended_supplies(models_by_short_ids(spark, folder).supply_distribution(False))


def report_top_supplies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_top_supplies(models_by_short_ids(spark, folder).supply_distribution(True))


def store_bestsellers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_bestsellers(models_by_short_ids(spark, folder).performance)


def report_funnel_top_next_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_funnel_top_next_products(models_by_short_ids(spark, folder).funnel)


# --- data checks ---------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(models_by_short_ids(spark, folder, store=True, shared=(*SHARED, "transitions")).named_models())


def check_expression_is_true(spark: SparkSession, folder: str) -> DataFrame:
    m = models_by_short_ids(spark, folder, store=True, shared=("performance", "funnel"))
    return quality.check_expression_is_true(
        {"product_funnel": m.funnel, "store_product_pair_recommendations": m.recommendations})


def check_transitions_present(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_transitions_present(models_by_short_ids(spark, folder).transitions)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    m = models_by_short_ids(spark, folder, store=True, shared=(*SHARED, "transitions"))
    return quality.data_quality_report(m.named_models(), m.transitions)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = models_by_short_ids(spark, folder, store=True)
    raw = m.raw
    return quality.check_unique_keys([
        ("raw_customers", raw.customers, ["id"]),
        ("raw_orders", raw.orders, ["id"]),
        ("raw_items", raw.items, ["id"]),
        ("raw_products", raw.products, ["sku"]),
        ("raw_stores", raw.stores, ["id"]),
        ("raw_supplies", raw.supplies, ["id", "sku"]),
        ("sales_enriched", m.sales, ["item_id"]),
        ("store_product_performance", m.performance, ["store_id", "sku"]),
        ("product_funnel", m.funnel, ["previous_product_sku", "next_product_sku"]),
    ])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return quality.check_accepted_values(raw.products, raw.supplies)


def check_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_referential_integrity(_raw(spark, folder).by_name())


def check_supply_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_supply_consistency(_raw(spark, folder).supplies)


# --- dimensions and facts ------------------------------------------------------------

def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_product(_raw(spark, folder))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_store(_raw(spark, folder))


def dim_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_customer_summary(_raw(spark, folder))


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.fct_orders(_raw(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_date(_raw(spark, folder))


# --- sales analytics -----------------------------------------------------------------

def product_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_sales_daily(models(spark, folder).sales)


def margin_by_product_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.margin_by_product_type(models(spark, folder).sales)


def store_profit_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_profit_vs_revenue(models(spark, folder).sales)


def profit_by_perishability(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return analytics.profit_by_perishability(m.sales, m.dim_product)


def product_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_mix_monthly(models(spark, folder).sales)


def promotion_before_after(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return analytics.promotion_before_after(m.sales, m.recommended_products)


def store_product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel split by the store of the earlier order."""
    m = models(spark, folder)
    stores = m.orders.select(F.col("order_id").alias("previous_order_id"), "store_id")
    tagged = m.transitions.join(stores, "previous_order_id")
    return funnel.funnel_from(tagged, ("store_id",)).select(
        "store_id", "previous_product_sku", "next_product_sku", "transition_count",
        "customer_count", "avg_days_between_orders", "pct_of_previous_product_next_purchases",
    )


def promotion_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of recommended pairs before and after a promotion start."""
    m = models_by_short_ids(spark, folder, store=True)
    return promotions.promotion_pair_lift(m.sales, m.recommendations)


def recommendation_backtest(spark: SparkSession, folder: str, cut_off: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Recommendations from orders before `cut_off` against purchases from then on."""
    m = models_by_short_ids(spark, folder)
    earlier = m.raw.orders.where(order_date_of(F.col("ordered_at")) < F.lit(cut_off))
    recommended = Models(replace(m.raw, orders=earlier)).recommendations
    return promotions.recommendation_backtest(recommended, m.orders, m.items, m.products, cut_off)


# --- customers -----------------------------------------------------------------------

def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customer_rate(models(spark, folder).orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(models(spark, folder).orders)


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    return customers.time_to_second_order(dimensions.dim_customer_summary(_raw(spark, folder)))


def product_return_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How soon the buyers of each product order again."""
    m = models(spark, folder)
    return returns.product_return_curve(m.orders, m.items, m.products)


def repeat_buyer_type_preference(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return customers.repeat_buyer_type_preference(m.order_amounts, m.sales)


def first_basket_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return customers.first_basket_repeat_rate(m.orders, m.items, m.products)


# --- validation ----------------------------------------------------------------------

def raw_data_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's raw orders and items against those of the month before."""
    m = models(spark, folder)
    return drift.raw_data_drift(m.order_amounts, m.items)


def validate_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean orders and the quarantine to a fresh work folder; return the quarantine."""
    raw = _raw(spark, folder)
    clean, quarantine = validation.validate_orders(raw.orders, raw.stores)
    out = work_folder(spark, "validate_raw_orders")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def validate_raw_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean items and the quarantine to a fresh work folder; return the quarantine."""
    raw = _raw(spark, folder)
    clean, quarantine = validation.validate_items(raw.items, raw.orders, raw.products)
    out = work_folder(spark, "validate_raw_items")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return validation.order_total_reconciliation(raw.orders, raw.items, raw.products)


# --- publishing and exports ----------------------------------------------------------

def publish_model(spark: SparkSession, folder: str, dataset: str = "marts") -> DataFrame:
    """Publish store_product_performance under `dataset` and read it back by name."""
    location = work_folder(spark, f"publish_{dataset}")
    return sinks.publish_model(
        models(spark, folder).performance, "store_product_performance", dataset, location)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the recommended-perishables report as CSV and read the files back."""
    report = report_recommended_perishables(spark, folder)
    out = work_folder(spark, "export_csv")
    sinks.export_csv(report, out)
    return sinks.read_csv_export(spark, out, report.schema)


def write_sales_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write sales_enriched by order month, rewrite the latest months, read all back."""
    sales_df = stored(models(spark, folder).sales, "sales")
    out = work_folder(spark, "sales_by_month")
    sinks.write_by_month(sales_df, out)
    latest = sales_df.agg(F.max("order_date").alias("d")).collect()[0]["d"]
    if latest is not None:
        recent = sales_df.where(F.trunc("order_date", "month") == F.trunc(F.lit(latest), "month"))
        sinks.write_by_month(recent, out)
    return sinks.read_by_month(spark, out).select(*sales.SALES_ENRICHED_COLUMNS, "order_month")


def full_model_build(spark: SparkSession, folder: str, dataset: str = "analytics") -> DataFrame:
    """Build, publish and check every model; rows per model.

    Builds of unchanged raw files share a location, so one that was stopped is resumed.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
        "recursiveFileLookup", True).load([f"{folder}/{name}.parquet" for name in RAW_SCHEMAS])
    state = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]
    location = f"{checkpoint_root(spark)}/tillroll/build_{dataset}_{state}"
    return build.full_model_build(spark, _raw(spark, folder), dataset, location)


# --- baskets, paths and ranks --------------------------------------------------------

def _baskets(m: Models) -> DataFrame:
    return baskets.order_sku_sets(m.orders, m.items, m.products)


def same_basket_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.same_basket_pair_affinity(_baskets(models(spark, folder)))


def frequent_basket_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_basket_itemsets(_baskets(models(spark, folder)))


def basket_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_association_rules(_baskets(models(spark, folder)))


def product_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return funnel.product_purchase_paths(m.orders, m.items, m.products)


def product_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    return transition_rank.product_transition_rank(models(spark, folder).funnel)


# --- approximate aggregates ----------------------------------------------------------

def approx_funnel_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_funnel_customer_count(models(spark, folder).transitions)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(models(spark, folder).order_amounts)


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_monthly_active_customers(models(spark, folder).orders)


def store_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sales per store over the whole history (batch form)."""
    return analytics.store_hourly_sales(models(spark, folder).sales)


# --- predictive ----------------------------------------------------------------------

def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return predictive.customer_segments(staging.stg_customers(m.raw.customers), m.order_amounts, m.sales)


def repeat_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return predictive.repeat_purchase_propensity(staging.stg_customers(m.raw.customers), m.order_amounts, m.items)


def next_product_recommender(spark: SparkSession, folder: str) -> DataFrame:
    m = models_by_short_ids(spark, folder)
    best = predictive.next_product_recommender(m.orders, m.items, m.products, funnel.funnel_from(m.transitions))
    return with_full_ids(best, "customer_id")


def store_product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return predictive.store_product_demand_forecast(models_by_short_ids(spark, folder).sales)


def _models_up_to(spark: SparkSession, folder: str, as_of: dt.date | None) -> Models:
    """Stored models that ignore orders made after `as_of`."""
    raw = _raw(spark, folder).with_short_ids()
    if as_of is not None:
        earlier = F.coalesce(order_date_of(F.col("ordered_at")) <= F.lit(as_of), F.lit(True))
        raw = replace(raw, orders=raw.orders.where(earlier))
    return Models(raw, store=True)


def supply_reorder_plan(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Perishable supplies to have in each store on the 14 days after `as_of`.

    Later sales are ignored; the default is the last date with a sale.
    """
    m = _models_up_to(spark, folder, as_of)
    forecast = stored(predictive.store_product_demand_forecast(m.sales, as_of=as_of), "forecast")
    return supply.supply_reorder_plan(m.supply_distribution(True), forecast, m.supplies)


def supply_stock_levels(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                        service_level: float = 0.95) -> DataFrame:
    """Units of perishable supplies that rarely run out on each of the 14 days after `as_of`.

    Later sales are ignored; the default is the last date with a sale.
    """
    m = _models_up_to(spark, folder, as_of)
    last = as_of or m.sales.agg(F.max("order_date")).first()[0]
    return supply.supply_stock_levels(m.supply_distribution(True), m.sales, m.supplies, last, service_level)


def learn_recommendation_weights(spark: SparkSession, folder: str, cut_off: dt.date = dt.date(2025, 7, 1),
                                 days: int = 180) -> DataFrame:
    """Hand-set and learned weights of recommendations, tested on purchases from `cut_off` on.

    Weights are learned on the `days` days before, from recommendations of the time before these.
    """
    raw = _raw(spark, folder).with_short_ids()

    def before(date: dt.date) -> Models:
        return Models(replace(raw, orders=raw.orders.where(order_date_of(F.col("ordered_at")) < F.lit(date))))

    def candidates(m: Models) -> DataFrame:
        return recommendations.scored_pairs(m.performance, m.funnel)

    def later(m: Models, date: dt.date) -> DataFrame:
        return promotions.later_transitions(m.orders, m.items, m.products, date)

    start, known = cut_off - dt.timedelta(days), before(cut_off)
    learned = learned_weights.learn_weights(candidates(before(start)), later(known, start))
    return learned_weights.compare_weights(candidates(known), later(Models(raw), cut_off), learned)
