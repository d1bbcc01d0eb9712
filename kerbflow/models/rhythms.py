"""Cluster pickup locations by hourly profile: commuter, office, nightlife and airport zones."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.counting import count_trips
from kerbflow.operators.selections import filter_located
from kerbflow.sources.scratch import materialize

# One list of centroids per k-means run.
CentroidSets = list[list[list[float]]]

_NUM_FEATURES = 48
_NUM_INITS = 16


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Build each busy pickup location's ``profile``: trip shares by weekday and weekend hour."""
    slot = F.col("pickup_hour") + F.when(F.col("day_type") == "weekend", 24).otherwise(
        0
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(_NUM_FEATURES - 1)),
        lambda index: zero_if_null(F.try_element_at("by_slot", index)) / F.col("trips"),
    )
    return (
        count_trips(
            filter_located(trips, "pu_location_id"),
            "pu_location_id",
            slot.alias("slot"),
        )
        .groupBy("pu_location_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias(
                "by_slot"
            ),
            F.sum("trips").alias("trips"),
        )
        .filter(F.col("trips") >= min_trips)
        .select("pu_location_id", "trips", profile.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Run k-means with ``k`` clusters, capped at the number of distinct profiles.

    ``cluster`` is the smallest member location id; ``sq_distance`` is measured to the centroid.

    MLlib's k-means uses a single initialization that depends on partitioning. This implementation
    updates several runs in each pass over the profiles and seeds them from location id hashes, so
    the result is deterministic and robust to a poor initialization.
    """
    profiles = materialize(profiles)
    centroids = _fit_centroids(profiles, _init_centroids(profiles, k, seed))
    assignments = _assign_clusters(profiles, [centroids]).select(
        "pu_location_id", "trips", "centre", "distance"
    )
    cluster_ids = assignments.groupBy("centre").agg(
        F.min("pu_location_id").alias("cluster")
    )
    return assignments.join(cluster_ids, "centre").select(
        "pu_location_id", "trips", "cluster", F.col("distance").alias("sq_distance")
    )


def _init_centroids(profiles: DataFrame, k: int, seed: int) -> CentroidSets:
    """Sample initial centroids with k-means++, weighted by squared distance to the nearest one."""
    centroid_sets: CentroidSets = [[] for _ in range(_NUM_INITS)]
    weight = F.coalesce("distance", F.lit(1.0))
    for centroid_index in range(k):
        hash_value = F.xxhash64(
            F.lit(seed), F.lit(centroid_index), "attempt", "pu_location_id"
        )
        uniform = (F.pmod(hash_value, 2**52) + 0.5) / 2**52
        sampled_profiles = (
            _assign_clusters(profiles, centroid_sets)
            .filter(weight > 0)
            .groupBy("attempt")
            .agg(F.min_by("profile", -F.log(uniform) / weight))
        )
        for run, profile in sampled_profiles.collect():
            centroid_sets[run].append(profile)
    return centroid_sets


def _fit_centroids(
    profiles: DataFrame, centroid_sets: CentroidSets
) -> list[list[float]]:
    """Iterate Lloyd's algorithm until the best run converges, and return that run's centroids."""
    mean = F.array(*(F.avg(F.col("profile")[slot]) for slot in range(_NUM_FEATURES)))
    while True:
        clusters = _assign_clusters(profiles, centroid_sets).groupBy(
            "attempt", "centre"
        )
        updated_sets = [list(centroids) for centroids in centroid_sets]
        costs = np.zeros(len(centroid_sets))
        nonempty_counts = np.zeros(len(centroid_sets))
        for run, centroid_index, cost, centroid in clusters.agg(
            F.sum("distance"), mean
        ).collect():
            updated_sets[run][centroid_index] = centroid
            costs[run] += cost
            nonempty_counts[run] += 1
        # Rank runs with empty clusters last. Round costs so floating-point noise can't break ties.
        best_run = np.lexsort((costs.round(12), -nonempty_counts))[0]
        if np.allclose(
            updated_sets[best_run], centroid_sets[best_run], rtol=0, atol=1e-12
        ):
            return updated_sets[best_run]
        centroid_sets = updated_sets


def _assign_clusters(profiles: DataFrame, centroid_sets: CentroidSets) -> DataFrame:
    """Return one row per profile and run, with the nearest ``centre`` and squared ``distance``."""

    def squared_distance_to(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("centre"))

    # Pass the centroids as a single JSON literal to avoid thousands of literal expressions.
    centroids_literal = F.from_json(
        F.lit(json.dumps(centroid_sets)), "array<array<array<double>>>"
    )
    nearest = F.array_min(F.transform("centres", squared_distance_to))
    return profiles.select(
        "*", F.posexplode(centroids_literal).alias("attempt", "centres")
    ).select(*profiles.columns, "attempt", F.inline(F.array(nearest)))
