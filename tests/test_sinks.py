"""Publishing, CSV export, month-partitioned writes, seed CSV reading and the full build."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import build
from tillroll.sources import seeds, sinks
from tillroll.sources.raw import RawSources


def test_publish_twice_keeps_one_copy(spark, sf0001):
    perf = jobs.store_product_performance(spark, sf0001)
    out = jobs.publish_model(spark, sf0001)
    assert out.count() == perf.count()
    assert out.exceptAll(perf).count() == 0 and perf.exceptAll(out).count() == 0
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in perf.schema]


def test_export_csv_round_trip_keeps_blanks(spark, tmp_path):
    schema = "name string, n bigint, flag boolean, note string"
    rows = [(" lead", 1, True, "tail "), ("a, b", None, None, None), ("say \"hi\"", 3, False, "x"), ("cup 12\" wide, lid", 4, True, "two\nlines")]
    df = spark.createDataFrame(rows, schema)
    folder = str(tmp_path / "out")
    sinks.export_csv(df, folder)
    back = sinks.read_csv_export(spark, folder, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_month_rewrite_replaces_only_those_months(spark, tmp_path):
    df = spark.createDataFrame(
        [("i1", "2024-01-05"), ("i2", "2024-02-05"), ("i3", None)], "item_id string, d string"
    ).withColumn("order_date", F.to_date("d")).drop("d")
    folder = str(tmp_path / "sales")
    sinks.write_by_month(df, folder)
    sinks.write_by_month(df.where("item_id = 'i2'"), folder)
    back = sorted(r["item_id"] for r in sinks.read_by_month(spark, folder).collect())
    assert back == ["i1", "i2", "i3"]
    months = sorted(p for p in os.listdir(folder) if p.startswith("order_month="))
    assert len(months) == 3


def test_write_sales_partitioned_equals_sales(spark, sf0001):
    back = jobs.write_sales_partitioned(spark, sf0001)
    s = jobs.sales_enriched(spark, sf0001).withColumn("order_month", F.trunc("order_date", "month"))
    assert back.exceptAll(s).count() == 0 and s.exceptAll(back).count() == 0


def test_seed_csv_reading_keeps_values_and_fails_on_bad_rows(spark, tmp_path):
    path = tmp_path / "raw_supplies.csv"
    # Made-up seed rows: upper-case header, CRLF endings, a quoted comma, trailing blanks.
    path.write_bytes(b'ID,NAME,COST,PERISHABLE,SKU\r\nSUP-1,"bag, paper ",12,True,A\r\n'
                     b'SUP-2,caf\xc3\xa9 beans,40,,B \r\nSUP-3,"cup 12"" wide, lid",7,False,C\r\n')
    got = seeds.read_seed_csv(spark, str(path), "raw_supplies").collect()
    assert [tuple(r) for r in got] == [("SUP-1", "bag, paper ", 12, True, "A"),
                                      ("SUP-2", "café beans", 40, None, "B "),
                                      ("SUP-3", 'cup 12" wide, lid', 7, False, "C")]
    bad = tmp_path / "bad.csv"
    for row in (b"SUP-1,x,twelve,True,A", b"SUP-1,x,12"):
        bad.write_bytes(b"ID,NAME,COST,PERISHABLE,SKU\r\n" + row + b"\r\n")
        with pytest.raises(Exception):
            seeds.read_seed_csv(spark, str(bad), "raw_supplies").collect()


def test_a_stopped_build_resumes_beside_another_of_the_same_names(spark, sf0001, data_root, tmp_path, monkeypatch):
    raw = RawSources.from_folder(spark, sf0001)
    whole = {r["model_name"]: r["row_count"] for r in
             build.full_model_build(spark, raw, "build_test", str(tmp_path / "whole")).collect()}
    assert list(whole) == build.MODEL_ORDER
    location, write, written = str(tmp_path / "stopped"), build.write_version, []

    def stop_at_the_eighth(df, name, where):
        if len(written) == 7:
            raise InterruptedError
        written.append(name)
        return write(df, name, where)

    monkeypatch.setattr(build, "write_version", stop_at_the_eighth)
    with pytest.raises(InterruptedError):
        build.full_model_build(spark, raw, "build_test", location)
    monkeypatch.setattr(build, "write_version", lambda df, name, where: written.append(name) or write(df, name, where))
    odd = RawSources.from_folder(spark, os.path.join(data_root, "odd"))
    sinks.publish_model(odd.customers, "stg_orders", "build_test", str(tmp_path / "other"))
    resumed = {r["model_name"]: r["row_count"] for r in
               build.full_model_build(spark, raw, "build_test", location).collect()}
    assert resumed == whole and written == build.MODEL_ORDER
    for name, rows in whole.items():
        assert spark.table(f"build_test.{name}").count() == sinks.read_published(spark, name, location).count() == rows
    assert sinks.read_published(spark, "data_quality_report", location).count() == 62


def test_publishing_replaces_and_keeps_locations_apart(spark, tmp_path):
    one, other = str(tmp_path / "one"), str(tmp_path / "other")
    sinks.publish_model(spark.range(5), "numbers", "publish_test", one)
    assert sinks.publish_model(spark.range(3), "numbers", "publish_test", one).count() == 3
    assert sinks.publish_model(spark.range(1).selectExpr("id as n"), "numbers", "publish_test", other).columns == ["n"]
    assert sinks.read_published(spark, "numbers", one).count() == 3
    with pytest.raises(LookupError):
        sinks.read_published(spark, "letters", one)
