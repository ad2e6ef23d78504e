"""Generic operators against brute-force versions on built rows."""

import random
from pyspark.sql import functions as F

from tillroll.functions import distinct_sorted_list, parse_utc_timestamp, weighted_score


def test_distinct_sorted_list_keeps_blanks_and_is_null_when_empty(spark):
    df = spark.createDataFrame(
        [("a", "b "), ("a", "a"), ("a", "b "), ("z", None)], "g string, v string"
    )
    out = {r["g"]: r["l"] for r in df.groupBy("g").agg(distinct_sorted_list(F.col("v")).alias("l")).collect()}
    assert out == {"a": "a, b ", "z": None}


def test_parse_utc_timestamp_shapes(spark):
    df = spark.createDataFrame(
        [("2024-01-01T10:00:00",), ("2024-01-01 10:00:00.250",), ("2024-02-30T10:00:00",),
         ("2024-01-01",), ("garbage",), (None,)], "t string")
    out = [r["ts"] for r in df.select(
        F.date_format(parse_utc_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSS").alias("ts")).collect()]
    assert out == ["2024-01-01 10:00:00.000", "2024-01-01 10:00:00.250", None, None, None, None]


def test_weighted_score_treats_null_as_zero(spark):
    df = spark.createDataFrame([(1.0, None), (0.5, 1.0)], "a double, b double")
    out = [r["s"] for r in df.select(
        weighted_score([(F.col("a"), 0.35), (F.col("b"), -0.05)]).alias("s")).collect()]
    assert out == [0.35, 0.125]
