"""Open-ended models: held-out accuracy against naive baselines, and every row present."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import funnel, predictive


@pytest.fixture(scope="module")
def models(spark, sf001):
    return jobs.models(spark, sf001, store=True)


def test_segments_follow_recency_frequency_and_spend(spark, sf001):
    rows = jobs.customer_segments(spark, sf001).collect()
    assert len(rows) == jobs.stg_customers(spark, sf001).count()
    for row in rows:
        r, f, m = row["r_score"], row["f_score"], row["m_score"]
        assert (row["segment"] == "no_orders") == (row["frequency"] == 0)
        if row["frequency"]:
            assert (row["segment"] == "champions") == (min(r, f, m) >= 4)
            assert (row["segment"] in ("at_risk", "hibernating")) <= (r <= 2)
    ordered = sorted((x for x in rows if x["frequency"]), key=lambda x: x["recency_days"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(ordered, ordered[1:]))


def test_propensity_beats_recency_on_the_last_known_period(spark, models):
    snapshots = predictive.customer_snapshots(models.order_amounts, models.items).cache()
    model = predictive.propensity_model(snapshots.where("period >= 2"))
    test = model.transform(snapshots.where("period = 1")).withColumn("recency", -F.col("log_days_since_last"))

    def auc(column):
        return BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(test)

    assert auc("rawPrediction") > auc("recency") > 0.5


def test_snapshots_know_only_what_came_before_them(spark):
    orders = spark.createDataFrame(
        [("o1", "a", dt.date(2025, 1, 1), 5.0), ("o2", "a", dt.date(2025, 3, 1), 7.0), ("o3", "b", dt.date(2025, 3, 31), 1.0),
         ("o4", None, dt.date(2025, 3, 31), 1.0), ("o5", "b", None, 1.0)],
        "order_id string, customer_id string, order_date date, order_total double")
    items = spark.createDataFrame([("o1",), ("o1",)], "order_id string")
    got = {(r["customer_id"], r["period"]): (r["as_of_date"].isoformat(), r["orders_so_far"], r["label"])
           for r in predictive.customer_snapshots(orders, items).collect()}
    assert got == {("a", 2): ("2025-01-30", 1, 1.0), ("a", 1): ("2025-03-01", 2, 0.0),
                   ("a", 0): ("2025-03-31", 2, None), ("b", 0): ("2025-03-31", 1, None)}


def test_recommender_beats_popularity_and_serves_every_customer(spark, models):
    cutoff = F.lit(dt.date(2025, 10, 1))
    past, future = (models.orders.where(c) for c in (F.col("order_date") < cutoff, F.col("order_date") >= cutoff))
    items = models.items.join(past, "order_id", "left_semi").cache()
    pairs = funnel.funnel_from(funnel.transitions_from(past, items, models.products))
    recommended = predictive.next_product_recommender(past, items, models.products, pairs).cache()
    customers = past.where("customer_id is not null").select("customer_id").distinct()
    assert recommended.groupBy("customer_id").count().where("count = 5").count() == customers.count()
    popular = items.groupBy("sku").count().orderBy(F.desc("count"), "sku").limit(5).select("sku")
    bought = future.join(models.items, "order_id").select("customer_id", "sku").distinct().cache()
    assert recommended.join(bought, ["customer_id", "sku"]).count() > \
        customers.crossJoin(popular).join(bought, ["customer_id", "sku"]).count()


def test_forecast_beats_repeating_the_last_two_weeks(spark, models):
    sales = models.sales
    as_of = sales.agg(F.max("order_date")).first()[0] - dt.timedelta(14)

    def units(first, last, name):
        return sales.where((F.col("order_date") > F.lit(first)) & (F.col("order_date") <= F.lit(last))).groupBy(
            "store_id", "sku").agg(F.count("*").alias(name))

    forecast = predictive.store_product_demand_forecast(sales, as_of=as_of)
    sold = sales.where(F.col("order_date") <= F.lit(as_of)).select("store_id", "sku").distinct()
    assert forecast.groupBy("store_id", "sku").count().where("count = 14").count() == sold.count()
    compared = units(as_of, as_of + dt.timedelta(14), "actual").join(
        units(as_of - dt.timedelta(14), as_of, "repeated"), ["store_id", "sku"], "full").join(
        forecast.groupBy("store_id", "sku").agg(F.sum("forecast_units").alias("forecast")), ["store_id", "sku"], "full").fillna(0)
    errors = compared.agg(F.sum(F.abs(F.col("actual") - F.col("forecast"))), F.sum(F.abs(F.col("actual") - F.col("repeated")))).first()
    assert errors[0] < errors[1]
