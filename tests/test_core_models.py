"""Every query with reference SQL agrees with it, on the regular and the odd tables."""

import os

import pytest

from tests.compare import assert_matches_sql
from tillroll import jobs
from tillroll.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, reference_sql(name), folder)
