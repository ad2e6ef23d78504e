"""Hand-computed cases on built rows for the sales, funnel and recommendation models."""

from decimal import Decimal

from tests.builders import items_of, order, raw
from tillroll.plans import funnel, recommendations, sales, supply, staging


def transitions(spark, orders, items):
    r = raw(spark, orders, items)
    t = funnel.transitions_from(staging.orders_once(r.orders), staging.items_once(r.items),
                                staging.stg_products(r.products))
    return sorted((x["previous_product_sku"], x["next_product_sku"]) for x in t.collect()), t


def test_baskets_are_sets_and_units_count_repeats(spark):
    orders = [order("o1", "c1", "2024-01-01T09:00:00"), order("o2", "c1", "2024-01-02T09:00:00")]
    items = items_of("o1", "A", "A", "B") + items_of("o2", "A", "C")
    pairs, _ = transitions(spark, orders, items)
    assert pairs == [("A", "A"), ("A", "C"), ("B", "A"), ("B", "C")]
    perf = sales.store_product_performance(raw(spark, orders, items))
    assert {r["sku"]: r["units_sold"] for r in perf.collect()}["A"] == 3


def test_empty_or_unknown_basket_breaks_the_chain(spark):
    orders = [order("o1", "c1", "2024-01-01T09:00:00"), order("o2", "c1", "2024-01-02T09:00:00"),
              order("o3", "c1", "2024-01-03T09:00:00"), order("o4", "c2", "2024-01-01T09:00:00"),
              order("o5", "c2", "2024-01-02T09:00:00"), order("o6", "c2", "2024-01-03T09:00:00")]
    items = items_of("o1", "A") + items_of("o3", "C") + items_of("o4", "A") + items_of("o5", "ZZZ") \
        + items_of("o6", "C")
    pairs, _ = transitions(spark, orders, items)
    assert pairs == []


def test_same_time_orders_sort_by_id_as_text_and_gap_counts_calendar_days(spark):
    orders = [order("9", "c1", "2024-01-01T23:59:00"), order("10", "c1", "2024-01-01T23:59:00"),
              order("11", "c1", "2024-01-02T00:01:00")]
    items = items_of("9", "B") + items_of("10", "A") + items_of("11", "C")
    _, t = transitions(spark, orders, items)
    got = sorted((r["previous_order_id"], r["next_order_id"], r["days_between_orders"]) for r in t.collect())
    assert got == [("10", "9", 0), ("9", "11", 1)]


def test_null_customers_never_pair_but_still_sell(spark):
    orders = [order("o1", None, "2024-01-01T09:00:00"), order("o2", None, "2024-01-02T09:00:00")]
    items = items_of("o1", "A") + items_of("o2", "B")
    pairs, _ = transitions(spark, orders, items)
    assert pairs == []
    assert sales.sales_enriched(raw(spark, orders, items)).count() == 2


def test_unit_economics_edge_cases(spark):
    orders = [order("o1", "c1", "2024-01-01T09:00:00"), order("o1", "c1", "2024-01-01T09:00:00"),
              order("o2", "c1", "2024-01-01T10:00:00", store="s2")]
    items = items_of("o1", "A", "D", "M") + items_of("o1", "A") + items_of("o2", "B")
    rows = {(r["order_id"], r["sku"]): r for r in sales.sales_enriched(raw(spark, orders, items)).collect()}
    assert len(rows) == 4  # a repeated order row and a repeated item row count once
    a = rows[("o1", "A")]
    assert a["total_supply_cost"] == Decimal("0.60")  # the repeated milk link counts twice
    assert a["gross_profit"] == Decimal("4.40")
    assert a["gross_margin_percentage"] == Decimal("0.880000000")
    assert a["tax_adjusted_customer_price"] == Decimal("5.312500000")
    assert rows[("o1", "D")]["gross_margin_percentage"] is None  # price 0
    assert rows[("o2", "B")]["tax_adjusted_customer_price"] is None  # store without a rate
    m = rows[("o1", "M")]
    assert m["total_supply_cost"] == Decimal("0.05")


def test_pair_types_and_single_candidate_store(spark):
    orders = [order(f"o{i}", "c1", f"2024-01-0{i}T09:00:00") for i in range(1, 4)]
    items = items_of("o1", "M") + items_of("o2", "A", "M") + items_of("o3", "M")
    r = raw(spark, orders, items)
    perf = sales.store_product_performance(r)
    fun = funnel.product_funnel(r)
    recs = recommendations.store_product_pair_recommendations_from(perf, fun).collect()
    types = sorted((x["previous_product_sku"], x["next_product_sku"], x["promotion_pair_type"]) for x in recs)
    # merch -> merch is dropped; any two different types pair as food_bev.
    assert types == [("A", "M", "food_bev_pairing"), ("M", "A", "food_bev_pairing")]


def test_one_candidate_scores_zero_and_ranks_first(spark):
    orders = [order("o1", "c1", "2024-01-01T09:00:00"), order("o2", "c1", "2024-01-02T09:00:00")]
    items = items_of("o1", "A") + items_of("o2", "C")
    r = raw(spark, orders, items)
    recs = recommendations.store_product_pair_recommendations_from(
        sales.store_product_performance(r), funnel.product_funnel(r)).collect()
    assert len(recs) == 1
    assert recs[0]["recommendation_score"] == 0.0 and recs[0]["recommendation_rank"] == 1
    assert recs[0]["normalized_pair_funnel_strength"] is None


def test_unrecommended_perishable_has_zero_count_and_null_lists(spark):
    orders = [order("o1", "c1", "2024-01-01T09:00:00")]
    items = items_of("o1", "A", "C")
    r = raw(spark, orders, items)
    s = sales.sales_enriched(r)
    rec = spark.createDataFrame([], "store_id string, promotion_pair_type string, sku string, product_name string")
    dist = supply.store_supply_distribution_from(s, staging.stg_supplies(r.supplies), rec).collect()
    by = {x["supply_id"]: x for x in dist}
    assert set(by) == {"milk", "bread"}  # the null-flag box and non-perishable cup are out
    assert by["milk"]["estimated_supply_units_used"] == 2  # repeated link counted twice
    assert by["milk"]["recommended_product_count_using_supply"] == 0
    assert by["milk"]["recommended_products_using_supply"] is None
    assert by["milk"]["is_used_by_recommended_products"] is False
    assert abs(sum(x["pct_of_store_supply_units"] for x in dist) - 1.0) < 1e-12
