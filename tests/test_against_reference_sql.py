"""Every query with reference SQL returns the same bag of rows as that SQL."""

from __future__ import annotations

import pytest

from rosterlens import jobs
from rosterlens.oracles import oracle_queries
from tests.oracle_support import assert_same_bag

SCALES = ("sf0.01",)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    assert_same_bag(df, folder, oracle_queries()[name])


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    df = getattr(jobs, name)(spark, folder)
    assert_same_bag(df, folder, oracle_queries()[name])
