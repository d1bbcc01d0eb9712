"""All-pairs shortest paths between zones, weighted by median route duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.network.links import EDGE_KEYS, select_trip_edges
from kerbflow.operators.cleaning import trip_seconds
from kerbflow.operators.costly import repartition_across_cores
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.quantiles import MEDIAN, exact_quantiles
from kerbflow.sources.scratch import materialize, release

# A path's cost packs its leg count into this many low bits and its seconds into the high bits.
# Costs can then be added and compared as single integers: by time first, then by leg count.
_LEG_BITS = 20


def build_route_legs(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute exact median ``seconds`` per inter-zone route with at least ``min_trips`` durations."""
    durations = (
        select_trip_edges(trips, zones)
        .filter(F.col("from_id") != F.col("to_id"))
        .withColumn("duration", trip_seconds())
    )
    # Cleaned trips last at most a day, which bounds the number of distinct durations per route.
    medians = exact_quantiles(
        durations, EDGE_KEYS, "duration", {"seconds": MEDIAN}, few_values=True
    )
    return medians.filter(F.col("num_values") >= min_trips).drop("num_values")


def compute_shortest_paths(legs: DataFrame) -> DataFrame:
    """Return the shortest path's ``seconds`` and ``legs``, and the direct time, per connected pair.

    Ties are broken by fewest legs. Each iteration doubles the path length covered. A shortest path
    longer than ``max_legs`` starts with a shortest path of exactly ``max_legs`` legs, so only those
    are extended, and the search ends when there are none.
    """
    cost, seconds = F.col("cost"), F.col("seconds")
    leg_count = cost % 2**_LEG_BITS
    leg_cost = F.shiftleft(seconds, _LEG_BITS) + 1
    paths = materialize(
        legs.select(*EDGE_KEYS, leg_cost.alias("cost"), seconds.alias("direct"))
    )
    max_legs = 1
    while not (frontier := paths.filter(leg_count == max_legs)).isEmpty():
        previous_paths = paths
        paths = materialize(
            paths.unionByName(_extend_paths(frontier, paths), allowMissingColumns=True)
            .groupBy(*EDGE_KEYS)
            .agg(F.min(cost).alias("cost"), F.max("direct").alias("direct"))
        )
        release(previous_paths)
        max_legs *= 2
    return paths.select(
        *EDGE_KEYS,
        F.shiftright(cost, _LEG_BITS).alias("seconds"),
        leg_count.alias("legs"),
        F.col("direct").alias("direct_seconds"),
    )


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join each prefix path to the suffixes that start at its destination, dropping round trips."""
    return (
        repartition_across_cores(prefixes, "from_id")
        .alias("head")
        .join(
            broadcast_if_small(suffixes).alias("tail"),
            F.col("head.to_id") == F.col("tail.from_id"),
        )
        .withColumn("total", F.col("head.cost") + F.col("tail.cost"))
        .select("head.from_id", "tail.to_id", F.col("total").alias("cost"))
        .filter(F.col("from_id") != F.col("to_id"))
    )
