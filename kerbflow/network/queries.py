"""Entry points that run each network analysis on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.dataset import open_trips
from kerbflow.network.communities import detect_communities
from kerbflow.network.flow_rank import compute_pagerank
from kerbflow.network.travel_times import compute_shortest_paths, build_route_legs


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over passenger flows."""
    data = open_trips(spark, data_dir)
    return compute_pagerank(data.by_route(), data.zones)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time per connected zone pair from median route durations."""
    data = open_trips(spark, data_dir)
    return compute_shortest_paths(build_route_legs(data.cleaned(), data.zones))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of zones whose trips mostly stay within the group."""
    data = open_trips(spark, data_dir)
    return detect_communities(data.by_route(), data.zones)
