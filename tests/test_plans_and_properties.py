"""Plan shape and invariants of the core models."""

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions import full_id, short_id

CORE = ["sales_enriched", "store_product_performance", "product_funnel_transitions",
        "product_funnel", "store_product_pair_recommendations", "store_supply_distribution"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_cartesian_or_python_in_core_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_item_scan_reads_only_needed_columns(spark, sf0001):
    plan = jobs.sales_enriched(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,order_id:string,sku:string>" in plan
    supplies_scan = [line for line in plan.splitlines() if "raw_supplies.parquet" in line]
    assert supplies_scan and all("name:" not in line for line in supplies_scan)


def test_sales_shuffle_items_once_and_read_no_amounts(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.sales_enriched(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    orders_scan = [line for line in plan.splitlines() if "raw_orders.parquet" in line]
    assert orders_scan and all("order_total:" not in line for line in orders_scan)
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "raw_items.parquet" in line)
    join = max(i for i in range(scan) if "SortMergeJoin [order_id" in lines[i])
    assert sum("Exchange hashpartitioning" in line for line in lines[join:scan]) == 1


def test_sales_shuffle_orders_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(jobs.sales_enriched(spark, sf0001)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(lines) if "raw_orders.parquet" in line)
    items = max(i for i in range(scan) if "raw_items.parquet" in lines[i])
    assert sum("Exchange hashpartitioning" in line for line in lines[items:scan]) == 1


def test_models_without_ids_move_short_ids(spark, sf0001):
    m = jobs.models_by_short_ids(spark, sf0001)
    for model, names in ((m.sales, ("item_id", "order_id", "customer_id")), (m.transitions, ("customer_id", "previous_order_id"))):
        assert {dict(model.dtypes)[name] for name in names} == {"binary"}


def test_short_ids_keep_every_text_apart(spark):
    # Made-up ids; some look like a UUID but are none.
    uuid = "b899d806-1ca6-85c9-7c2f-a9060ffdd6ab"
    texts = [uuid, uuid.upper(), uuid[:-1] + "g", uuid[:-1] + "\n", uuid + "\n", "", "c1", "żółć", "x" * 16, "x" * 15 + "\0", None]
    rows = spark.createDataFrame([(text,) for text in texts], "id string").select(
        "id", short_id(F.col("id")).alias("short")).withColumn("again", full_id(F.col("short"))).collect()
    assert all(row["id"] == row["again"] for row in rows)
    assert len({row["short"] and bytes(row["short"]) for row in rows}) == len(texts)
    assert len(rows[0]["short"]) == 16


def test_expression_checks_write_no_sales(spark, sf0001, monkeypatch):
    names = []
    monkeypatch.setattr(jobs, "stored", lambda df, name: names.append(name) or df)
    jobs.check_expression_is_true(spark, sf0001)
    assert sorted(names) == ["funnel", "performance"]


def test_units_and_transitions_add_up(spark, sf001):
    sales = jobs.sales_enriched(spark, sf001)
    perf = jobs.store_product_performance(spark, sf001)
    assert perf.agg(F.sum("units_sold")).collect()[0][0] == sales.count()
    baskets = jobs.order_baskets(spark, sf001)
    seq = jobs.customer_order_sequence(spark, sf001).where("customer_id is not null")
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("m"))
    numbered = seq.join(sizes, "order_id")
    a = numbered.alias("a")
    b = numbered.alias("b")
    expected = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id"))
                      & (F.col("b.customer_order_number") == F.col("a.customer_order_number") + 1)) \
        .agg(F.sum(F.col("a.m") * F.col("b.m"))).collect()[0][0]
    assert jobs.product_funnel_transitions(spark, sf001).count() == expected


def test_shares_sum_to_one(spark, sf001):
    f = jobs.product_funnel(spark, sf001)
    worst = f.groupBy("previous_product_sku").agg(
        F.sum("pct_of_previous_product_next_purchases").alias("s")
    ).agg(F.max(F.abs(F.col("s") - 1))).collect()[0][0]
    assert worst < 0.01  # each share is rounded to 4 places
    d = jobs.store_supply_distribution(spark, sf001)
    worst = d.groupBy("store_id").agg(F.sum("pct_of_store_supply_units").alias("s")) \
        .agg(F.max(F.abs(F.col("s") - 1))).collect()[0][0]
    assert worst < 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        small = jobs.store_product_pair_recommendations(spark, sf0001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        large = jobs.store_product_pair_recommendations(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, small), key=str) == sorted(map(tuple, large), key=str)
