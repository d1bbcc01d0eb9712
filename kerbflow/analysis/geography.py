"""Reports on pickup and dropoff locations.

Rankings group by location name, so IDs with the same name are merged and null names are excluded.
Most for-hire trips have no pickup location, so these reports mainly reflect the metered services.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.counting import (
    count_trips,
    explode_trip_endpoints,
    count_trips_where,
)
from kerbflow.operators.ranking import top_k, top_n_per_group
from kerbflow.operators.selections import from_feeds, filter_located, filter_metered
from kerbflow.schema import FEEDS, ROUTE, SIDES

_BOROUGH_PAIR = ("pickup_borough", "dropoff_borough")
_ZONE_PAIR = ("pickup_zone", "dropoff_zone")

# A rollup at this grain supports every report in this module except the hourly flows.
LOCATION_GRAIN = ("trip_type", *ROUTE, *_BOROUGH_PAIR, *_ZONE_PAIR)


def pickups_by_borough(facts: DataFrame) -> DataFrame:
    """Count pickups per borough, sorted by descending count."""
    counts = count_trips(filter_located(facts, "pickup_borough"), "pickup_borough")
    return counts.orderBy(F.desc("trips"), "pickup_borough")


def top_zones(facts: DataFrame, side: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` ``pickup`` or ``dropoff`` zones by trip count, with their boroughs."""
    keys = [f"{side}_zone", f"{side}_borough"]
    return top_k(
        count_trips(filter_located(facts, f"{side}_zone"), *keys), "trips", keys, k
    )


def top_borough_pairs(facts: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` directed borough pairs by trip count, including same-borough trips."""
    counts = count_trips(filter_located(facts, *_BOROUGH_PAIR), *_BOROUGH_PAIR)
    return top_k(counts, "trips", _BOROUGH_PAIR, k)


def top_routes(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` directed zone pairs by trip count, including same-zone trips."""
    counts = count_trips(filter_located(facts, *_ZONE_PAIR), *_ZONE_PAIR)
    return top_k(counts, "trips", _ZONE_PAIR, k)


def top_routes_per_type(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` routes per metered service, so the larger service does not dominate."""
    valid_trips = filter_located(filter_metered(facts), *_ZONE_PAIR)
    counts = count_trips(valid_trips, "trip_type", *_ZONE_PAIR).withColumnRenamed(
        "trips", "trip_count"
    )
    ranked_routes = top_n_per_group(counts, "trip_type", "trip_count", _ZONE_PAIR, n)
    return ranked_routes.orderBy("trip_type", "rn")


def borough_mix(facts: DataFrame) -> DataFrame:
    """Count pickups per borough, pivoted by service and sorted by descending total."""
    return (
        count_trips(
            filter_located(facts, "pickup_borough"), "pickup_borough", "trip_type"
        )
        .groupBy("pickup_borough")
        .agg(
            *(count_trips_where(from_feeds([feed])).alias(feed.name) for feed in FEEDS),
            F.sum("trips").alias("total"),
        )
        .orderBy(F.desc("total"), "pickup_borough")
    )


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs for every lookup zone, including trips with one known endpoint."""
    zone_lookup = zones.select(
        F.col("LocationID").alias("location_id"), "Zone", "Borough"
    )
    return _join_flow_counts(
        zone_lookup, explode_trip_endpoints(trips), ["location_id"]
    )


def zone_imbalance(trips: DataFrame, zones: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` zones with the highest dropoff-to-pickup ratio."""
    ratio_col = "dropoff_to_pickup_ratio"
    active_zones = (
        zone_flows(trips, zones)
        .filter(F.col("pickups") + F.col("dropoffs") > 0)
        .withColumn(ratio_col, F.round(F.try_divide("dropoffs", "pickups"), 2))
    )
    return top_k(active_zones, ratio_col, ["location_id"], k).drop("location_id")


def imbalance_by_reporting(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's dropoff-to-pickup ratio for all trips and for trips with both endpoints.

    For-hire bases report dropoffs far more often than pickups, which inflates the ratio in the
    zones they serve. If ``complete_ratio`` is near 1 and ``reported_ratio`` is not, the imbalance
    is caused by missing location data rather than actual traffic.
    """
    zone_lookup = zones.select(
        F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone")
    )
    is_complete = F.isnotnull("pu_location_id") & F.isnotnull("do_location_id")
    side_filters = {f"{side}s": F.col("side") == side for side in SIDES}
    filters = {
        **side_filters,
        **{f"complete_{n}": cond & is_complete for n, cond in side_filters.items()},
    }
    flows = (
        explode_trip_endpoints(count_trips(trips, *ROUTE))
        .groupBy("location_id")
        .agg(*(count_trips_where(cond).alias(name) for name, cond in filters.items()))
    )
    ratios = {
        "reported_ratio": F.try_divide("dropoffs", "pickups"),
        "complete_ratio": F.try_divide("complete_dropoffs", "complete_pickups"),
    }
    return (
        zone_lookup.join(flows, "location_id", "left")
        .fillna(0, list(filters))
        .withColumns(ratios)
    )


def zone_flows_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``net_inflow`` (dropoffs minus pickups) per zone and hour of day."""
    zone_hours = zones.select(
        F.col("LocationID").alias("location_id"),
        F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<long>")).alias(
            "hour_of_day"
        ),
        F.col("Zone").alias("zone"),
    )
    endpoints = explode_trip_endpoints(
        trips, hour_of_day=(F.hour("pickup_datetime"), F.hour("dropoff_datetime"))
    )
    flows = _join_flow_counts(zone_hours, endpoints, ["location_id", "hour_of_day"])
    return flows.withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))


def _join_flow_counts(
    locations: DataFrame, endpoints: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join pre-aggregated ``pickups`` and ``dropoffs`` counts onto ``locations``."""
    flows = (
        count_trips(endpoints, *keys, "side")
        .groupBy(*keys)
        .agg(
            *(
                count_trips_where(F.col("side") == side).alias(f"{side}s")
                for side in SIDES
            )
        )
    )
    return locations.join(flows, keys, "left").fillna(0, ["pickups", "dropoffs"])
