"""Tests that compare each plan with its DuckDB reference query on sample, edge-case and empty data."""

import pytest

from pulsemill.plans.registry import discover_plans
from tests.support import assert_matches_sql, get_sample_data_dir

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    source = get_sample_data_dir("sf0.01")
    assert_matches_sql(PLANS[name].run(spark, source), PLANS[name].sql, source)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_case_and_skewed_data(
    spark, small_shards, odd_source, name
):
    assert_matches_sql(PLANS[name].run(spark, odd_source), PLANS[name].sql, odd_source)


@pytest.mark.parametrize("name", PLANS)
def test_handles_empty_tables(spark, empty_source, name):
    result_df = PLANS[name].run(spark, empty_source)
    if PLANS[name].sql:
        assert_matches_sql(result_df, PLANS[name].sql, empty_source)
    else:
        assert result_df.collect() == []
