"""Running totals and group totals that avoid moving a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbflow.operators.joins import (
    prepare_skew_join,
    get_shuffle_partitions,
    unique_column_name,
)

# Ranges are hash-partitioned, so each partition needs several of them to balance the load.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 2**14
_MIN_RANGE_ROWS = 256
_SAMPLES_PER_RANGE = 32


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value: Column, row_count: int
) -> DataFrame:
    """Add a ``running`` column with the cumulative sum of ``value``, ascending by ``order_by``.

    Rows are split into ranges using sampled sort keys. Each range is summed independently and
    offset by the total of the preceding ranges. ``row_count`` only sizes the sample and may be
    approximate. Ties are ordered arbitrarily. ``df`` is read three times, so materialize it first.
    """
    keyed_df = df.withColumn(
        "sort_key", F.struct(*(c.alias(f"k{i}") for i, c in enumerate(order_by)))
    )
    target_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df)
    num_ranges = min(target_ranges, row_count // _MIN_RANGE_ROWS + 1, _MAX_RANGES)
    keys_df = keyed_df.select("sort_key")
    sample_df = keys_df.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1)), seed=0
    )
    sorted_keys = F.sort_array(F.collect_list("sort_key"))
    boundary_keys = F.filter(sorted_keys, lambda _, i: i % _SAMPLES_PER_RANGE == 0)
    [[bounds_json, num_bounds]] = sample_df.agg(
        F.to_json(boundary_keys), F.size(boundary_keys)
    ).collect()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(keys_df.schema[0].dataType))
    step_sizes = F.lit([2**power for power in range(num_bounds.bit_length(), -1, -1)])

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("sort_key"), index + step
        ).otherwise(index)

    bucketed_df = keyed_df.withColumn(
        "range", F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (  # At most about _MAX_RANGES rows
        bucketed_df.groupBy("range")
        .agg(F.sum(value).alias("total"))
        .select(
            "range",
            F.coalesce(F.sum("total").over(preceding_window), F.lit(0)).alias(
                "running"
            ),
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.join(F.broadcast(offsets_df), "range", "left")
        .withColumn("running", F.col("running") + F.sum(value).over(running_window))
        .drop("range", "sort_key")
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per key, using null-safe equality.

    A small lookup table is broadcast. A large one uses a shuffle join with hot keys salted.
    """
    df, lookup_df, salt_cols = prepare_skew_join(df, lookup_df, keys)
    key_aliases = {
        key: unique_column_name(f"looked_up_{key}", df) for key in (*keys, *salt_cols)
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *salt_cols, *key_aliases.values()
    )
