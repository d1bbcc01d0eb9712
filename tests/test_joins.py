"""Test joins to lookup tables too large to broadcast against Spark's built-in join."""

from collections import Counter

import pytest

from kerbflow.operators.joins import prepare_skew_join, join_lookup
from kerbflow.registry import all_queries
from tests.comparing import assert_same_table


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with skewed join keys (a third 7, a third null) and deliberate edge-case columns."""
    return spark.range(0, 9000, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key",
        "id AS `row.id`",
        "'mine' AS Salt",
        "map('a', id) AS tags",
    )


@pytest.fixture(scope="module")
def lookup(spark):
    values_sql = (
        "VALUES (7, 'hot'), (7, 'twice'), (10, 'cold'), (11, 'unused'), (NULL, 'none')"
    )
    return spark.sql(values_sql).toDF("key", "hash")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(rows, lookup, salted_joins, how):
    actual_df = join_lookup(rows, lookup, ["key"], how)
    expected_df = rows.join(lookup, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.drop("tags").collect()) == Counter(
        expected_df.drop("tags").collect()
    )


def test_hot_keys_are_salted_evenly_and_cold_keys_are_not_replicated(
    rows, lookup, salted_joins
):
    left_df, right_df, salt_columns = prepare_skew_join(rows, lookup, ["key"])
    assert max(Counter(left_df.select("key", *salt_columns).collect()).values()) < 200
    assert right_df.filter("key IN (10, 11)").count() == 2


def test_skips_salting_without_hot_keys(rows, lookup, salted_joins):
    assert prepare_skew_join(rows.filter("key > 7"), lookup, ["key"])[2] == []
    assert join_lookup(rows.limit(0), lookup, ["key"]).isEmpty()


def test_small_lookup_is_broadcast(rows, lookup, capsys):
    join_lookup(rows, lookup, ["key"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["fhv_pickup_borough_model", "question_to_sql"])
def test_query_results_match_for_salted_and_broadcast_joins(
    spark, small_dir, request, name
):
    expected = all_queries()[name](spark, small_dir).toArrow()
    request.getfixturevalue("salted_joins")
    assert_same_table(all_queries()[name](spark, small_dir), expected)
