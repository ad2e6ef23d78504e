"""Comparing two builds of a model."""

import pytest

from tillroll.plans.comparison import compare_builds

SCHEMA = "store string, sku string, units long, name string"
OLD = [("s1", "A", 1, "tea"), ("s1", "B", 2, None), ("s1", "C", 3, "Jam"), (None, "D", 4, "x"), ("s2", "E", 5, None)]
NEW = [("s1", "A", 1, "tea"), ("s1", "B", 2, None), ("s1", "C", 4, "jam"), (None, "D", 4, "x "), ("s3", None, None, None)]


def _changes(old, new):
    return {tuple(r) for r in compare_builds(old, new, ["store", "sku"]).collect()}


def test_lists_added_removed_and_changed_keys(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    changed = {("s1", "C", "changed", "name,units"), (None, "D", "changed", "name")}
    assert _changes(old, new) == changed | {("s2", "E", "removed", None), ("s3", None, "added", None)}
    assert _changes(new, old) == changed | {("s2", "E", "added", None), ("s3", None, "removed", None)}
    assert _changes(old, old) == set()
    assert len(_changes(old.limit(0), new)) == len(NEW)


def test_refuses_builds_with_other_columns(spark):
    old = spark.createDataFrame(OLD, SCHEMA)
    with pytest.raises(ValueError, match="name"):
        compare_builds(old, old.drop("name"), ["store", "sku"])
