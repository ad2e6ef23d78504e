"""Customer segments, repeat-purchase propensity, next-product recommendations and
store-product demand forecasts, all computed as distributed Spark jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import MONEY, days_between
from tillroll.operators.core import top_k_per_group
from tillroll.plans import funnel
from tillroll.session import stored


def _one_row_join(df: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the one row of `single`, an aggregate without groups, to every row."""
    return df.crossJoin(F.broadcast(single))


# --- RFM segments ----------------------------------------------------------------------

# Segment by recency, frequency and monetary scores (1 = lowest, 5 = highest), checked
# in this order; the first matching rule names the segment.
SEGMENT_RULES = [
    ("champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("loyal", lambda r, f, m: (r >= 3) & (f >= 4)),
    ("big_spenders", lambda r, f, m: (m >= 5) & (r >= 2)),
    ("new", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("promising", lambda r, f, m: (r >= 3) & (f <= 3)),
    ("at_risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("hibernating", lambda r, f, m: (r <= 2) & (f <= 2)),
]


def customer_segments(customers: DataFrame, orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Recency, frequency and spend per customer, scored into quintiles and segmented.

    Quintile cut points come from one approximate-percentile aggregate (a single row
    broadcast back), so no task ever ranks the whole customer base.
    """
    known = orders.where(F.col("customer_id").isNotNull())
    as_of = known.agg(F.max("order_date").alias("as_of"))
    per_customer = known.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast(MONEY).alias("monetary"),
    )
    units = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("units_bought")
    )
    base = _one_row_join(per_customer, as_of).withColumn(
        "recency_days", days_between(F.col("as_of"), F.col("last_order_date"))
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = base.agg(
        F.percentile_approx("recency_days", probs, 10_000).alias("r_cut"),
        F.percentile_approx("frequency", probs, 10_000).alias("f_cut"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, 10_000).alias("m_cut"),
    )

    def score(value, cut, higher_is_better=True):
        above = sum(F.when(value > cut[i], 1).otherwise(0) for i in range(4))
        return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)

    scored = _one_row_join(base, cuts).select(
        "customer_id", "recency_days", "frequency", "monetary",
        score(F.col("recency_days"), F.col("r_cut"), higher_is_better=False).alias("r_score"),
        score(F.col("frequency"), F.col("f_cut")).alias("f_score"),
        score(F.col("monetary").cast("double"), F.col("m_cut")).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = None
    for name, rule in SEGMENT_RULES:
        segment = F.when(rule(r, f, m), F.lit(name)) if segment is None else segment.when(rule(r, f, m), F.lit(name))
    segment = segment.otherwise(F.lit("needs_attention"))
    out = customers.join(scored, "customer_id", "left").join(units, "customer_id", "left")
    return out.select(
        "customer_id", "customer_name",
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        "recency_days",
        F.coalesce("monetary", F.lit(0).cast(MONEY)).cast(MONEY).alias("monetary"),
        F.coalesce("units_bought", F.lit(0)).cast("bigint").alias("units_bought"),
        F.col("r_score").cast("int").alias("r_score"),
        F.col("f_score").cast("int").alias("f_score"),
        F.col("m_score").cast("int").alias("m_score"),
        F.when(F.col("frequency").isNull(), F.lit("no_orders")).otherwise(segment).alias("segment"),
    )


# --- repeat-purchase propensity ---------------------------------------------------------

PROPENSITY_FEATURES = [
    "log_orders", "log_recent_orders", "log_days_since_last", "orders_per_period",
    "mean_order_value", "mean_item_count",
]
RECENT_PERIODS = 3


def customer_snapshots(orders: DataFrame, items: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Every customer as known at past cut-off dates, and whether they then ordered.

    The cut-offs are the last order date in the data and every `horizon_days` before it,
    back to the customer's first order.  `label` is 1 if the customer ordered within
    `horizon_days` after the cut-off, else 0, and null at the last date, whose future is
    what the model predicts.  A customer has one row per cut-off however often they order,
    because orders are summed per period first.
    """
    known = orders.where("customer_id is not null and order_date is not null")
    counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    age = F.datediff(F.col("_end"), F.col("order_date"))
    per_period = (
        _one_row_join(known, known.agg(F.max("order_date").alias("_end"))).join(counts, "order_id", "left")
        .groupBy("customer_id", "_end", F.floor(age / horizon_days).cast("int").alias("period")).agg(
            F.count(F.lit(1)).alias("_orders"), F.sum("_items").alias("_items"),
            F.sum(F.col("order_total").cast("double")).alias("_value"), F.max("order_date").alias("_last"))
    )
    grid = per_period.groupBy("customer_id", "_end").agg(F.max("period").alias("_oldest")).select(
        "customer_id", "_end", "_oldest", F.explode(F.sequence(F.lit(0), F.col("_oldest"))).alias("period"))
    in_time = Window.partitionBy("customer_id").orderBy(F.col("period").desc())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    cut_off = F.expr(f"date_sub(_end, period * {horizon_days})")
    n_orders = F.sum("_orders").over(so_far)
    recent = F.sum("_orders").over(in_time.rowsBetween(1 - RECENT_PERIODS, 0))
    return grid.join(per_period.drop("_end"), ["customer_id", "period"], "left").select(
        "customer_id", "period", cut_off.alias("as_of_date"),
        n_orders.alias("orders_so_far"), F.max("_last").over(so_far).alias("last_order_date"),
        F.log1p(n_orders.cast("double")).alias("log_orders"),
        F.log1p(F.coalesce(recent, F.lit(0)).cast("double")).alias("log_recent_orders"),
        F.log1p(F.datediff(cut_off, F.max("_last").over(so_far)).cast("double")).alias("log_days_since_last"),
        (n_orders / (F.col("_oldest") - F.col("period") + 1)).alias("orders_per_period"),
        F.coalesce(F.sum("_value").over(so_far) / n_orders, F.lit(0.0)).alias("mean_order_value"),
        F.coalesce(F.sum("_items").over(so_far) / n_orders, F.lit(0.0)).alias("mean_item_count"),
        F.when(F.col("period") > 0, F.lead(F.col("_orders").isNotNull()).over(in_time).cast("double")).alias("label"),
    )


def propensity_model(snapshots: DataFrame):
    """Logistic regression on standardized snapshot features (Spark ML, distributed)."""
    assembler = VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assembler, scaler, lr]).fit(snapshots.where(F.col("label").isNotNull()))


def repeat_purchase_propensity(customers: DataFrame, orders: DataFrame, items: DataFrame,
                               horizon_days: int = 30) -> DataFrame:
    """Probability that each customer orders within `horizon_days` after the last date in
    the data, learned from how customers went on after earlier dates.

    Customers without a dated order have nulls.
    """
    snapshots = stored(customer_snapshots(orders, items, horizon_days), "customer_snapshots")
    model = propensity_model(snapshots)
    scored = model.transform(snapshots.where("period = 0")).select(
        "customer_id", "as_of_date", "orders_so_far", "last_order_date",
        vector_to_array("probability")[1].alias("repeat_probability"),
    )
    return customers.select("customer_id").join(scored, "customer_id", "left").select(
        "customer_id", "as_of_date", "orders_so_far", "last_order_date", "repeat_probability",
        (F.col("repeat_probability") >= 0.5).alias("predicted_repeat"),
    )


# --- next-product recommendations -------------------------------------------------------

# How many of a customer's own purchases weigh as much as what customers in general buy next.
PRIOR_PURCHASES = 100


def next_product_scores(orders: DataFrame, items: DataFrame, products: DataFrame,
                        funnel_pairs: DataFrame, k: int = 5) -> DataFrame:
    """Estimated share of each candidate product in each customer's next purchases.

    What all customers bought after the SKUs of the customer's latest basket is the
    starting point, and the customer's own purchases shift it.  The `k` products sold most
    are candidates for everyone, and stand in for a customer without a known basket.
    """
    customers = orders.where("customer_id is not null").select("customer_id").distinct()
    sold = items.join(products.select("sku"), "sku")
    popular = sold.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    popular = _one_row_join(popular, popular.agg(F.sum("_n").alias("_all"))).select(
        "sku", (F.col("_n") / F.col("_all")).alias("_share")).orderBy(F.desc("_share"), "sku").limit(k)
    baskets = funnel.sequenced_baskets(orders, items, products)
    latest = baskets.groupBy("customer_id").agg(F.max("n").alias("n"))
    last = baskets.join(latest, ["customer_id", "n"]).select("customer_id", F.col("sku").alias("previous_product_sku"))
    size = last.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_basket"))
    totals = funnel_pairs.groupBy("previous_product_sku").agg(F.sum("transition_count").alias("_out"))
    following = funnel_pairs.join(totals, "previous_product_sku").select(
        "previous_product_sku", F.col("next_product_sku").alias("sku"),
        (F.col("transition_count") / F.col("_out")).alias("_p"))
    nothing = F.lit(0.0)
    candidates = (
        last.join(following, "previous_product_sku").join(size, "customer_id")
        .select("customer_id", "sku", (F.col("_p") / F.col("_basket")).alias("_next"), nothing.alias("_share"), nothing.alias("_own"))
        .unionByName(customers.crossJoin(F.broadcast(popular)).select(
            "customer_id", "sku", nothing.alias("_next"), "_share", nothing.alias("_own")))
        .unionByName(baskets.groupBy("customer_id", "sku").agg(F.count(F.lit(1)).cast("double").alias("_own")).select(
            "customer_id", "sku", nothing.alias("_next"), nothing.alias("_share"), "_own"))
    )
    own = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_bought"))
    start = F.when(F.col("_basket").isNull(), F.col("_share")).otherwise(F.col("_next"))
    return (
        candidates.groupBy("customer_id", "sku").agg(*[F.sum(c).alias(c) for c in ("_next", "_share", "_own")])
        .join(size, "customer_id", "left").join(own, "customer_id", "left")
        .select("customer_id", "sku", ((F.col("_own") + PRIOR_PURCHASES * start)
                                       / (F.coalesce("_bought", F.lit(0)) + PRIOR_PURCHASES)).alias("score"), "_share")
    )


def next_product_recommender(orders: DataFrame, items: DataFrame, products: DataFrame,
                             funnel_pairs: DataFrame, k: int = 5) -> DataFrame:
    """The `k` most likely next products of every customer with an order.

    Equal scores rank by how much a product sells, then by SKU.  There are fewer than `k`
    only if fewer products were ever sold.
    """
    scores = next_product_scores(orders, items, products, funnel_pairs, k)
    top = top_k_per_group(scores, ["customer_id"], [F.desc("score"), F.desc("_share"), F.asc("sku")], k, "recommendation_rank")
    names = products.select("sku", "product_name", "product_type")
    return top.join(names, "sku", "left").select(
        "customer_id", "recommendation_rank", "sku", "product_name", "product_type", "score"
    )


# --- demand forecast --------------------------------------------------------------------

def store_product_demand_forecast(sales: DataFrame, horizon_days: int = 14, half_life_weeks: int = 8,
                                  as_of: dt.date | None = None) -> DataFrame:
    """Daily units per (store, SKU) for the `horizon_days` after `as_of`.

    Every SKU that a store ever sold has a forecast: its mean daily units, times how the
    store's sales on that weekday compare with its average day.  In both, a week's weight
    halves every `half_life_weeks`, so old sales fade out but are never cut off.

    Args:
        as_of: later sales are ignored.  The default is the last date with a sale.
    """
    dated = sales.where("order_date is not null")
    if as_of is not None:
        dated = dated.where(F.col("order_date") <= F.lit(as_of))
    end = dated.agg(F.max("order_date").alias("_end") if as_of is None else F.lit(as_of).alias("_end"))
    fading = 0.5 ** (1 / half_life_weeks)
    week = F.floor(F.datediff("_end", "order_date") / 7)
    weekly = (
        _one_row_join(dated.groupBy("store_id", "sku", "order_date").agg(F.count(F.lit(1)).alias("_units")), end)
        .groupBy("store_id", "sku", "_end", F.dayofweek("order_date").alias("_weekday")).agg(
            F.sum(F.col("_units") * F.pow(F.lit(fading), week)).alias("_units"), F.max(week).alias("_oldest"))
    )
    # A product sold for the first time last week is not taken for an established one.
    weeks = F.greatest(F.max("_oldest") + 1, F.lit(half_life_weeks))
    level = weekly.groupBy("store_id", "sku", "_end").agg(
        (F.sum("_units") * (1 - fading) / (1 - F.pow(F.lit(fading), weeks)) / 7).alias("_daily"))
    by_weekday = weekly.groupBy("store_id", "_weekday").agg(F.sum("_units").alias("_units"))
    of_store = by_weekday.groupBy("store_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_weekday", "_units"))).alias("_by_weekday"), F.sum("_units").alias("_all"))
    share = F.coalesce(F.try_element_at("_by_weekday", F.dayofweek("forecast_date")), F.lit(0.0)) / F.col("_all")
    return level.join(of_store, "store_id").select(
        "store_id", "sku", "_daily", "_by_weekday", "_all",
        F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon_days))).alias("forecast_date"),
    ).select("store_id", "sku", "forecast_date", (F.col("_daily") * 7 * share).alias("forecast_units"))
