"""Build the weighted edges between lookup zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.counting import count_trips
from kerbflow.operators.joins import broadcast_if_small

EDGE_KEYS = ("from_id", "to_id")


def select_trip_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips with both endpoints in the zone lookup, renamed to ``from_id`` and ``to_id``."""
    trips = trips.withColumnsRenamed(
        {"pu_location_id": "from_id", "do_location_id": "to_id"}
    )
    for join_key in EDGE_KEYS:
        zone_ids = zones.select(F.col("LocationID").alias(join_key))
        trips = trips.join(broadcast_if_small(zone_ids), join_key, "left_semi")
    return trips


def build_zone_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``trips`` per directed pair of lookup zones, including self-loops."""
    return select_trip_edges(
        count_trips(trips, "pu_location_id", "do_location_id"), zones
    )
