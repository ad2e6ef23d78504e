"""Queries without reference SQL, checked against brute force or their error bounds."""

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import baskets, funnel, staging, transition_rank
from tillroll.sources.raw import RawSources


def _baskets(spark, folder):
    r = RawSources.from_folder(spark, folder)
    return baskets.order_sku_sets(
        staging.orders_once(r.orders), staging.items_once(r.items), staging.stg_products(r.products)
    )


def test_frequent_itemsets_and_rules_match_brute_force(spark, sf0001):
    sets = [tuple(r["skus"]) for r in _baskets(spark, sf0001).collect()]
    n = len(sets)
    counts = Counter()
    for s in sets:
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] += 1
    min_count = 0.01 * n
    want = {c: v for c, v in counts.items() if v >= min_count}
    got = {tuple(r["items"]): r["orders"] for r in jobs.frequent_basket_itemsets(spark, sf0001).collect()}
    assert got == want

    want_rules = {}
    for s, v in want.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = v / counts[ante]
            if conf >= 0.2:
                want_rules[(ante, c)] = (v / n, conf, conf / (counts[(c,)] / n))
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
                 for r in jobs.basket_association_rules(spark, sf0001).collect()}
    assert set(got_rules) == set(want_rules)
    for k, v in want_rules.items():
        assert np.allclose(got_rules[k], v)


def test_transition_rank_is_the_fixed_point(spark, sf001):
    f = jobs.product_funnel(spark, sf001).collect()
    nodes = sorted({r["previous_product_sku"] for r in f} | {r["next_product_sku"] for r in f})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    counts = np.zeros((n, n))
    for r in f:
        counts[idx[r["previous_product_sku"]], idx[r["next_product_sku"]]] += r["transition_count"]
    out = counts.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += s[a] * counts[a] / out[a]
        dangling = s[out == 0].sum()
        s = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r["sku"]: (r["score"], r["score_rank"]) for r in jobs.product_transition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for sku in nodes:
        assert abs(got[sku][0] - s[idx[sku]]) <= 1e-6 * s[idx[sku]]
    ranks = sorted(nodes, key=lambda x: (-s[idx[x]], x))
    assert [got[x][1] for x in ranks] == list(range(1, n + 1))


def test_transition_rank_spreads_dangling_score(spark):
    edges = spark.createDataFrame(
        [("a", "b", 3), ("b", "a", 1), ("b", "c", 1)],
        "previous_product_sku string, next_product_sku string, transition_count bigint",
    )
    got = {r["sku"]: r["score"] for r in transition_rank.product_transition_rank(edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert set(got) == {"a", "b", "c"}


def test_approx_counts_within_bounds(spark, sf001):
    exact = {(r["previous_product_sku"], r["next_product_sku"]): r["customer_count"]
             for r in jobs.product_funnel(spark, sf001).collect()}
    approx = {(r["previous_product_sku"], r["next_product_sku"]): r["approx_customer_count"]
              for r in jobs.approx_funnel_customer_count(spark, sf001).collect()}
    assert set(exact) == set(approx)
    errors = []
    for k, e in exact.items():
        a = approx[k]
        if e < 100:
            assert abs(a - e) <= 1
        assert abs(a - e) <= 0.10 * e
        errors.append(abs(a - e) / e)
    assert sum(errors) / len(errors) <= 0.03


def test_approx_monthly_active_customers_within_bounds(spark, sf001):
    r = RawSources.from_folder(spark, sf001)
    orders = staging.orders_once(r.orders).where("customer_id is not null and order_date is not null")
    exact = {(x["store_id"], x["m"]): x["c"] for x in orders.groupBy(
        "store_id", F.trunc("order_date", "month").alias("m")).agg(F.countDistinct("customer_id").alias("c")).collect()}
    got = {(x["store_id"], x["month_start"]): x["approx_customers"]
           for x in jobs.approx_monthly_active_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= (1 if e < 100 else 0.05 * e)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    r = RawSources.from_folder(spark, sf001)
    totals = {}
    for x in staging.orders_once(r.orders).where("order_total is not null").select("store_id", "order_total").collect():
        totals.setdefault(x["store_id"], []).append(float(x["order_total"]))
    for row in jobs.approx_order_value_quantiles(spark, sf001).collect():
        v = sorted(totals[row["store_id"]])
        n = len(v)
        assert row["orders"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ok = [v[i - 1] for i in range(1, n + 1) if abs(i - q * n) <= 0.01 * n + 1]
            assert got in ok


def test_purchase_paths_follow_transitions(spark, sf0001):
    paths = jobs.product_purchase_paths(spark, sf0001)
    assert paths.agg(F.min("path_count")).collect()[0][0] >= 1
    r = RawSources.from_folder(spark, sf0001)
    t = funnel.transitions_from(staging.orders_once(r.orders), staging.items_once(r.items),
                                staging.stg_products(r.products))
    pairs = {(x["previous_product_sku"], x["next_product_sku"]) for x in t.collect()}
    for p in paths.collect():
        assert (p["first_sku"], p["second_sku"]) in pairs and (p["second_sku"], p["third_sku"]) in pairs
