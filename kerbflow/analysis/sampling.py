"""Deterministic stratified sampling of trips by service and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.joins import broadcast_if_small, estimated_bytes
from kerbflow.schema import ROUTE
from kerbflow.sources.scratch import materialize

TRIP_STRATA = ("trip_type", "pickup_month")
SAMPLE_COLUMNS = ("pickup_datetime", "dropoff_datetime", *ROUTE, "total_amount")
# Each sampled bucket is sorted by a single task, so the bucket count scales with input size. The
# upper bound keeps the buckets per stratum few enough for map-side aggregation of their counts.
_BUCKET_BYTES = 16 * 2**20
_MIN_BUCKET_BITS, _MAX_BUCKET_BITS = 12, 18


def trip_sample(trips: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Sample ``size`` trips per service and month. Weights sum to the total trip count."""
    return stratified_sample(
        trips.select(*TRIP_STRATA, *SAMPLE_COLUMNS), TRIP_STRATA, size, seed
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int,
    seed: int,
    bucket_bits: int | None = None,
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows per stratum, or all rows if the stratum is smaller.

    Duplicates are treated as separate rows. The result depends only on the data and the seed, not
    on row order. Stratum columns must not be null.

    Rows are logically ordered by a content hash, and random positions in that order are sampled.
    The first scan counts rows per hash bucket to map each sampled position to its bucket. The
    second scan filters to those buckets, so only their rows are shuffled.

    A bucket is a contiguous hash range identified by the top ``bucket_bits`` bits of the hash. The
    bucket count scales with input size and does not affect the sample.
    """
    keys = [*strata, "bucket"]
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    bucket_bits = bucket_bits or _estimate_bucket_bits(df)
    bucketed = df.withColumn("bucket", F.shiftright(row_hash, 64 - bucket_bits))
    positions = materialize(
        _draw_bucket_positions(bucketed.groupBy(*keys).count(), strata, size, seed)
    )
    row_counts = (
        bucketed.join(broadcast_if_small(positions.select(*keys)), keys, "left_semi")
        .groupBy(*df.columns, "bucket")
        .count()
    )
    stratum_trips = F.col("stratum_trips")
    weight = stratum_trips / F.least(stratum_trips, F.lit(size))
    return (
        _add_start_offsets(row_counts, keys, [row_hash, *df.columns])
        .join(broadcast_if_small(positions), keys)
        .filter(_contains_position("position"))
        .select(*df.columns, stratum_trips, weight.alias("weight"))
    )


def _estimate_bucket_bits(df: DataFrame) -> int:
    bits = (estimated_bytes(df) // _BUCKET_BYTES).bit_length()
    return min(max(bits, _MIN_BUCKET_BITS), _MAX_BUCKET_BITS)


def _draw_bucket_positions(
    bucket_counts: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return the stratum, ``bucket`` and bucket-relative ``position`` of each sampled row."""
    sampled = _sample_distinct_positions(
        F.col("stratum_trips"), size, F.xxhash64(F.lit(seed), *strata)
    )
    positions = (
        bucket_counts.groupBy(*strata)
        .agg(F.sum("count").alias("stratum_trips"))
        .withColumn("position", F.explode(sampled))
    )
    return (
        _add_start_offsets(bucket_counts, strata, ["bucket"])
        .join(positions, list(strata))
        .filter(_contains_position("position"))
        .withColumn("position", F.col("position") - F.col("start"))
        .drop("start", "count")
    )


def _add_start_offsets(
    counts: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``start`` offset: the exclusive prefix sum of ``count`` in each window partition."""
    end_offset = F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return counts.withColumn("start", end_offset - F.col("count"))


def _contains_position(position_col: str) -> Column:
    return (F.col(position_col) - F.col("start")).between(0, F.col("count") - 1)


def _sample_distinct_positions(population: Column, size: int, seed: Column) -> Column:
    """Uniformly sample up to ``size`` distinct indices below ``population`` (Floyd's algorithm)."""

    def sample_next(acc: Column, upper_bound: Column) -> Column:
        position = F.pmod(F.xxhash64(seed, upper_bound), upper_bound + 1)
        is_duplicate = F.array_contains(acc, position)
        return F.array_append(
            acc, F.when(is_duplicate, upper_bound).otherwise(position)
        )

    upper_bounds = F.sequence(F.greatest(population - size, F.lit(0)), population - 1)
    return F.aggregate(upper_bounds, F.array().cast("array<long>"), sample_next)
