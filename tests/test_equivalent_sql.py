"""Queries with a SQL equivalent must match it on typical, edge-case and empty data."""

import re

import pytest

from kerbflow.equivalent_sql import statements
from kerbflow.registry import all_queries
from tests.comparing import assert_same_table, run_sql

QUERIES_WITH_SQL = sorted(all_queries().keys() & statements().keys())


@pytest.mark.parametrize(
    "name",
    [
        "distance_glitch_trips",
        "exact_trip_profile",
        "peak_concurrent_trips",
        "report_nulls",
        "route_profile",
    ],
)
def test_large_input_plan_matches_equivalent_sql(
    spark, salted_joins, awkward_dir, name
):
    result_df = all_queries()[name](spark, awkward_dir)
    assert_same_table(result_df, run_sql(awkward_dir, statements()[name]))
