"""Tests for distributed running totals and lookup joins against plain Python results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.grouping import look_up, with_running_total
from kerbflow.operators import joins
from kerbflow.session import setting
from kerbflow.sources.scratch import materialize


def test_running_totals_carry_across_range_partitions(spark):
    values = random.Random(0).choices([-1, 1, 5], k=3000)
    df = spark.createDataFrame(
        [(f"{n:04}", v) for n, v in enumerate(values)], ["key", "v"]
    )
    totals_df = with_running_total(df, [F.col("key")], F.col("v"), len(values))
    assert [row.running for row in totals_df.orderBy("key").collect()] == list(
        accumulate(values)
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, capsys, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 9 = 0, id, NULL) AS key", "id"
    )
    lookup_df = materialize(
        spark.createDataFrame([(None, "hot"), (9, "cold")], "key long, v string")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
        ),
    ):
        joined_df = look_up(skewed_df, lookup_df, ["key"], how)
        value_counts = Counter(row.asDict().get("v") for row in joined_df.collect())
        joined_df.explain()

    assert value_counts == (
        {"hot": 8000, "cold": 1, None: 999} if how == "left" else {None: 999}
    )
    assert "skew=true" in capsys.readouterr().out


def test_hot_null_key_is_salted_across_partitions(spark, salted_joins):
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 9 = 0, id, NULL) AS key", "id AS salt"
    )
    lookup_df = materialize(
        spark.createDataFrame([(None, "hot"), (9, "cold")], "key long, v string")
    )
    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = look_up(skewed_df, lookup_df, ["key"])
        value_partitions = joined_df.select("v", F.spark_partition_id()).collect()

    assert joined_df.columns == ["key", "salt", "v"]
    assert Counter(v for v, _ in value_partitions) == {
        "hot": 8000,
        "cold": 1,
        None: 999,
    }
    assert max(Counter(partition for _, partition in value_partitions).values()) < 2500
