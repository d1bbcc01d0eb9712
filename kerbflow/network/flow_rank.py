"""Weighted PageRank over the zone graph, estimating where passenger flows take vehicles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.network.links import build_zone_edges
from kerbflow.operators.conform import union_all
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.ranking import share_of_total
from kerbflow.sources.scratch import materialize, release

# Virtual node that redistributes the score of dangling zones (those with no outgoing trips).
# Connecting each dangling zone to every other would give the same ranking with far more edges.
# Node ids are strings so that this one cannot collide with a location id.
_TELEPORT_NODE = "depot"
_ITERATIONS_PER_CHECK = 12


def compute_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the trip-weighted PageRank of each lookup zone. Scores sum to 1.

    With probability ``damping`` the random walk follows an outgoing trip. Otherwise, or if the
    zone has no outgoing trips, it teleports to a random zone.

    Uses power iteration, with one join and one aggregation per iteration. Each iteration scales the
    error by at most ``damping``; the loop stops once the resulting L1 bound is within ``tolerance``.
    """
    nodes = zones.select(
        F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone")
    )
    nodes = nodes.withColumn("node", F.col("location_id").cast("string"))
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize(
        _moves(build_zone_edges(trips, zones), nodes.select("node"), uniform_prob)
    )

    def teleport_prob(node_col: str) -> Column:
        return F.when(F.col(node_col) == _TELEPORT_NODE, 0.0).otherwise(uniform_prob)

    inflow = F.sum(F.col("score") * F.col("chance"))
    next_score = ((1 - damping) * teleport_prob("next_node") + damping * inflow).alias(
        "score"
    )
    contraction = damping**_ITERATIONS_PER_CHECK

    transition_lookup = broadcast_if_small(transitions)
    scores = materialize(
        transitions.select("node", teleport_prob("node").alias("score")).distinct()
    )
    while True:
        previous_scores = scores
        for _ in range(_ITERATIONS_PER_CHECK):
            contributions = scores.join(transition_lookup, "node")
            scores = contributions.groupBy(F.col("next_node").alias("node")).agg(
                next_score
            )
        scores = materialize(scores)
        error_bound = (
            _l1_distance(previous_scores, scores) * contraction / (1 - contraction)
        )
        release(previous_scores)
        if error_bound <= tolerance:
            break
    release(transitions)
    total_zone_score = (
        scores.filter(F.col("node") != _TELEPORT_NODE).select(F.sum("score")).scalar()
    )
    return nodes.join(scores, "node").select(
        "location_id", "zone", (F.col("score") / total_zone_score).alias("score")
    )


def _moves(edges: DataFrame, nodes: DataFrame, uniform_prob: float) -> DataFrame:
    """Return the undamped transition probability (``chance``) from ``node`` to ``next_node``."""
    trip_transitions = edges.select(
        F.col("from_id").cast("string").alias("node"),
        F.col("to_id").cast("string").alias("next_node"),
        share_of_total("trips", "from_id").alias("chance"),
    )
    from_zones = nodes.join(trip_transitions, "node", "left").fillna(
        {"next_node": _TELEPORT_NODE, "chance": 1.0}
    )
    teleport_node = F.lit(_TELEPORT_NODE)
    from_teleport = nodes.select(
        teleport_node.alias("node"),
        F.col("node").alias("next_node"),
        F.lit(uniform_prob).alias("chance"),
    )
    # Keep the teleport node, and therefore every zone, in the scores even with no incoming edges.
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        teleport_node.alias("node"),
        teleport_node.alias("next_node"),
        F.lit(0.0).alias("chance"),
    )
    return union_all([from_zones, from_teleport, self_loop])


def _l1_distance(previous_scores: DataFrame, current_scores: DataFrame) -> float:
    """Return the sum of absolute score differences across nodes."""
    joined = previous_scores.withColumnRenamed("score", "earlier").join(
        current_scores, "node"
    )
    return joined.agg(F.sum(F.abs(F.col("score") - F.col("earlier")))).first()[0] or 0.0
