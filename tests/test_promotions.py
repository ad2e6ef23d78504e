"""Recommended pairs: known scores, and lift, back-test and supply plan against plain loops."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions import weighted_score
from tillroll.plans import recommendations

# Known results: pair strength, earlier product's profit and units, later product's profit,
# price penalty (all normalized), and the score that follows.
KNOWN_SCORES = [
    (0.788148148148148, 1.0, 1.0, 1.0, 0.3, 0.9109),
    (0.68493827160493814, 1.0, 1.0, 0.667840521, 0.3, 0.8249),
    (0.71061728395061718, 1.0, 1.0, 0.551670326, 0.3, 0.8165),
    (0.14172839506172841, 1.0, 1.0, 0.135476654, 0.3, 0.5549),
    (0.11604938271604938, 1.0, 1.0, 0.061440941, 0.3, 0.5348),
    (0.089876543209876536, 1.0, 1.0, 0.0, 0.3, 0.5165),
    (0.5762962962962962, 0.135476654, 0.022727272727272728, 0.061440941, 1.0, 0.2061),
    (0.51358024691358017, 0.061440941, 0.053030303030303032, 0.135476654, 0.8, 0.1891),
    (0.51160493827160491, 0.0, 0.007575757575757576, 0.135476654, 0.7, 0.1659),
]


def test_known_scores_follow_from_their_features(spark):
    names = ["normalized_pair_funnel_strength", "normalized_previous_product_profit",
             "normalized_previous_product_units_sold", "normalized_next_product_profit",
             "normalized_tax_adjusted_price_penalty", "known"]
    score = weighted_score([(F.col(name), weight) for name, weight in recommendations.DEFAULT_WEIGHTS.values()])
    rows = spark.createDataFrame(KNOWN_SCORES, names).select("known", score.alias("score")).collect()
    assert [float(r["score"]) for r in rows] == [r["known"] for r in rows]


def test_pair_lift_equals_a_count_by_order(spark, sf001):
    start, days = dt.date(2025, 7, 1), dt.timedelta(28)
    baskets = defaultdict(Counter)
    for r in jobs.sales_enriched(spark, sf001).where("order_date is not null").collect():
        if start - days <= r["order_date"] < start + days:
            baskets[r["store_id"], r["order_date"] >= start, r["order_id"]][r["sku"]] += 1
    got = jobs.promotion_pair_lift(spark, sf001).collect()
    assert len(got) == jobs.store_product_pair_recommendations(spark, sf001).count() > 0
    for r in got:
        one, other = r["previous_product_sku"], r["next_product_sku"]
        for after, when in ((False, "before"), (True, "after")):
            mine = [b for (store, late, _), b in baskets.items() if store == r["store_id"] and late == after]
            assert r[f"previous_units_{when}"] == sum(b[one] for b in mine)
            assert r[f"next_units_{when}"] == sum(b[other] for b in mine)
            assert r[f"pair_units_{when}"] == sum(b[one] // 2 if one == other else min(b[one], b[other]) for b in mine)
        assert r["pair_unit_change"] == r["pair_units_after"] - r["pair_units_before"]


def test_back_test_counts_later_purchases_of_the_store(spark, sf001):
    stores = {r["order_id"]: r["store_id"] for r in jobs.stg_orders(spark, sf001).collect()}
    later = Counter((stores[r["previous_order_id"]], r["previous_product_sku"], r["next_product_sku"])
                    for r in jobs.product_funnel_transitions(spark, sf001).collect()
                    if r["next_ordered_at"] and r["next_ordered_at"].date() >= dt.date(2025, 7, 1))
    got = jobs.recommendation_backtest(spark, sf001).collect()
    assert got
    for r in got:
        mine = {(a, b): n for (store, a, b), n in later.items() if store == r["store_id"]}
        leaving = sum(n for (a, _), n in mine.items() if a == r["previous_product_sku"])
        reaching = sum(n for (_, b), n in mine.items() if b == r["next_product_sku"])
        pair = mine.get((r["previous_product_sku"], r["next_product_sku"]), 0)
        assert (r["later_previous_transitions"], r["later_pair_transitions"]) == (leaving, pair)
        assert r["later_share"] == (pair / leaving if leaving else None)
        assert r["base_share"] == (reaching / sum(mine.values()) if mine else None)


def test_reorder_plan_beats_repeating_the_last_two_weeks(spark, sf001):
    sales, links = jobs.sales_enriched(spark, sf001), defaultdict(list)
    for r in jobs.stg_supplies(spark, sf001).where("is_perishable").collect():
        links[r["sku"]].append((r["supply_id"], r["supply_name"]))
    rows = sales.where("order_date is not null").select("store_id", "sku", "order_date").collect()
    end = max(r["order_date"] for r in rows)
    as_of, forecast = end - dt.timedelta(14), defaultdict(float)
    plan = jobs.supply_reorder_plan(spark, sf001, as_of).collect()
    for r in plan:
        forecast[r["store_id"], r["supply_id"], r["supply_name"]] += r["forecast_units"]
        assert as_of < r["plan_date"] <= end and r["forecast_cost"] >= 0
    assert len(plan) == 14 * len(forecast)
    used = {True: Counter(), False: Counter()}
    for r in rows:
        if r["order_date"] > as_of - dt.timedelta(14):
            used[r["order_date"] > as_of].update((r["store_id"], *link) for link in links[r["sku"]])
    keys = forecast.keys() | used[True].keys() | used[False].keys()
    assert sum(abs(forecast[k] - used[True][k]) for k in keys) < sum(abs(used[False][k] - used[True][k]) for k in keys)


@pytest.mark.parametrize("name", ["promotion_pair_lift", "recommendation_backtest", "supply_reorder_plan"])
def test_odd_rows_do_no_harm(spark, data_root, name):
    assert getattr(jobs, name)(spark, f"{data_root}/odd").collect() is not None
