"""Exact quantiles per group, without sorting a group or holding it in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.conform import union_all
from kerbflow.operators.joins import join_lookup
from kerbflow.sources.scratch import materialize

MEDIAN = Fraction(1, 2)
# Maximum number of buckets per range in a refinement pass.
MAX_BUCKETS = 10_000
_BUCKETS_PER_DOUBLING = 16


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    few_values: bool = False,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Return ``num_values`` and one column for each named quantile of ``value``, per group.

    The p-quantile of n values is the one at ascending position ``ceil(p * n)``. Rows with a null
    value or key are skipped.

    Spark's exact percentile keeps all values of a group in one buffer. Here each pass only builds
    a histogram, which is partially aggregated before the shuffle. The counts identify the bucket
    containing each quantile, and later passes subdivide that bucket until it holds one distinct
    value. This takes two passes for meter readings, and one or two more for arbitrary fractions.

    Set ``few_values`` for a low-cardinality column. Each value then gets its own bucket, and one
    pass is enough.
    """
    value_col = F.col(value)
    values = rows.select(*keys, value).dropna(subset=keys).filter(value_col.isNotNull())
    bucket = value_col if few_values else _log_bucket(value_col)
    ranges = _initial_ranges(values, keys, value_col, bucket, quantiles)
    is_converged = F.col("low") == F.col("high")
    converged = []
    while True:
        ranges = materialize(ranges)
        converged.append(ranges.filter(is_converged))
        if ranges.filter(~is_converged).isEmpty():
            break
        ranges = _narrow_ranges(
            values, keys, value_col, ranges.filter(~is_converged), max_buckets
        )
    return (
        union_all(converged)
        .groupBy(*keys, "num_values")
        .agg(
            *(
                F.max(F.when(F.col("quantile") == q, F.col("low"))).alias(q)
                for q in quantiles
            )
        )
    )


def _initial_ranges(
    values: DataFrame,
    keys: Sequence[str],
    value_col: Column,
    bucket: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value range containing each group's ``quantile`` and its rank in that range."""
    num_values = F.col("num_values")
    target_ranks = [
        F.struct(
            F.lit(name).alias("quantile"),
            F.ceil(num_values * p.numerator / p.denominator).alias("rank"),
        )
        for name, p in quantiles.items()
    ]
    buckets = _histogram(values, keys, value_col, bucket).withColumnRenamed(
        "total", "num_values"
    )
    return _select_rank_buckets(buckets.select("*", F.inline(F.array(*target_ranks))))


def _narrow_ranges(
    values: DataFrame,
    keys: Sequence[str],
    value_col: Column,
    ranges: DataFrame,
    max_buckets: int,
) -> DataFrame:
    """Narrow each range to the bucket containing its rank. Small ranges narrow to one value."""
    low, high = F.col("low"), F.col("high")
    linear_bucket = F.floor((value_col - low) / (high - low) * (max_buckets - 1))
    bucket = F.when(F.col("size") <= max_buckets, value_col).otherwise(linear_bucket)
    in_range = join_lookup(values, ranges, keys).filter(value_col.between(low, high))
    range_keys = [*keys, "num_values", "quantile", "rank"]
    return _select_rank_buckets(
        _histogram(in_range, range_keys, value_col, bucket).drop("total")
    )


def _histogram(
    df: DataFrame, keys: Sequence[str], value_col: Column, bucket: Column
) -> DataFrame:
    """Return each bucket's ``size``, min and max, and its group's counts ``below`` it and in ``total``."""
    window = Window.partitionBy(*keys).orderBy("low")
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size = F.col("size")
    return (
        df.groupBy(*keys, bucket.alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .drop("bucket")
        .withColumns(
            {
                "below": F.sum(size).over(cumulative) - size,
                "total": F.sum(size).over(unbounded),
            }
        )
    )


def _select_rank_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the buckets containing their target ``rank``, and make it relative to the bucket."""
    rebased = buckets.withColumn("rank", F.col("rank") - F.col("below")).drop("below")
    return rebased.filter(F.col("rank").between(1, F.col("size")))


def _log_bucket(value_col: Column) -> Column:
    """Return a monotonic log-scale bucket. About 33,000 buckets cover all doubles."""
    return F.signum(value_col) * F.rint(
        _BUCKETS_PER_DOUBLING * F.log2(F.abs(value_col) + 1.0)
    )
