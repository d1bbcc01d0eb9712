"""Community detection: find groups of zones whose trips mostly stay within the group.

Groups are chosen to maximise modularity (Newman and Girvan, 2004). Each iteration finds the best
move per zone and the best merge per group. Simultaneous moves can conflict, so the next iteration
evaluates several larger and smaller subsets of them (trials) and continues from the best one. The
single best move is always among the trials, so modularity increases on every iteration.

Below, a share is a fraction of all trip endpoints. The excess share between a zone and a group, or
two groups, is the share of endpoints that connect them minus the share expected by chance.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbflow.network.links import EDGE_KEYS, build_zone_edges
from kerbflow.operators.counting import count_trips, count_trips_where
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.ranking import total_of
from kerbflow.session import built_once, run_concurrently
from kerbflow.sources.scratch import materialize, release

# Each trial applies the moves whose gain exceeds one of these fractions of the best gain.
_MOVE_AGGRESSIVENESS = (0, 0.1, 0.5)
_ZONE_COLUMNS = ("trial", "group", "group_trips", "zone", "zone_trips", "ends")


def detect_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Return each connected zone's inter-zone trip count and ``community`` (smallest member id).

    Runs one search from boroughs and one from singleton groups, and keeps the better result. Its
    modularity is at least that of the boroughs, and no move or merge gains more than ``min_gain``.
    """
    directed = build_zone_edges(trips, zones).filter(F.col("from_id") != F.col("to_id"))
    undirected = directed.select(
        F.stack(F.lit(2), *EDGE_KEYS, *reversed(EDGE_KEYS)).alias(*EDGE_KEYS), "trips"
    )
    edges = materialize(
        count_trips(undirected, *EDGE_KEYS).withColumnRenamed("from_id", "zone")
    )
    nodes = materialize(
        count_trips(edges, "zone")
        .join(zones.select(F.col("LocationID").alias("zone"), "Borough"), "zone")
        .select(
            "zone",
            F.col("trips").alias("zone_trips"),
            edges.select(F.sum("trips")).scalar().alias("ends"),
            F.min("zone").over(Window.partitionBy("Borough")).alias("borough"),
        )
    )

    def optimize_from(initial_group_col: str) -> tuple[Decimal, DataFrame]:
        assignments = nodes.withColumns(
            {"trial": F.lit(0), "group": F.col(initial_group_col)}
        )
        return _optimize_modularity(edges, assignments.drop("borough"), min_gain)

    local_optima = run_concurrently(
        trips.sparkSession, optimize_from, ["borough", "zone"]
    )
    release(edges, nodes)
    _, best_assignments = max(local_optima, key=lambda optimum: optimum[0])
    return best_assignments.select(
        F.col("zone").alias("location_id"),
        F.col("zone_trips").alias("trips"),
        F.min("zone").over(Window.partitionBy("group")).alias("community"),
    )


def _optimize_modularity(
    edges: DataFrame, trials: DataFrame, min_gain: float
) -> tuple[Decimal, DataFrame]:
    """Return the modularity and assignments once no move or merge gains more than ``min_gain``."""
    evaluated = materialize(_evaluate_trials(edges, trials))
    while True:
        trial_scores = evaluated.groupBy("trial").agg(
            F.sum("modularity").alias("modularity"),
            F.max("move").alias("move"),
            F.max("merge").alias("merge"),
        )
        best_trial = trial_scores.orderBy(F.desc("modularity"), "trial").first()
        if best_trial is None:
            return Decimal(0), evaluated
        assignments = evaluated.filter(F.col("trial") == best_trial.trial)
        best_steps = {kind: best_trial[kind] for kind in ("move", "merge")}
        improving_steps = {
            kind: step
            for kind, step in best_steps.items()
            if step and step.gain > min_gain
        }
        if not improving_steps:
            return best_trial.modularity, assignments
        previous = evaluated
        evaluated = materialize(
            _evaluate_trials(
                edges, _build_trial_assignments(assignments, improving_steps)
            )
        )
        release(previous)


def _build_trial_assignments(
    assignments: DataFrame, best_steps: dict[str, Row]
) -> DataFrame:
    """Assign each zone a ``group`` in every ``trial``, given the best move, best merge or both."""
    trial_groups = []
    for kind, step in best_steps.items():
        candidate = F.col(kind)
        conditions = [
            candidate.gain > step.gain * fraction for fraction in _MOVE_AGGRESSIVENESS
        ]
        conditions.append(candidate.mover == step.mover)
        trial_groups += [
            F.when(condition, candidate.target).otherwise(F.col("group"))
            for condition in conditions
        ]
    return assignments.select(
        "zone",
        "zone_trips",
        "ends",
        F.posexplode(F.array(*trial_groups)).alias("trial", "group"),
    )


def _evaluate_trials(edges: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute the ``modularity`` term, best ``move`` and best ``merge`` per trial and zone."""
    members = trials.withColumn("group_trips", total_of("zone_trips", "trial", "group"))
    neighbours = members.selectExpr(
        "trial", "zone AS to_id", "group AS target", "group_trips AS target_trips"
    )
    group_edges = edges.join(broadcast_if_small(neighbours), "to_id").join(
        broadcast_if_small(members), ["trial", "zone"]
    )
    # Aggregate by zone and neighbouring group first, so the windows below don't scan every edge.
    group_edges = count_trips(
        group_edges, *_ZONE_COLUMNS, "target", "target_trips"
    ).repartition("trial", "group")
    return (
        group_edges.withColumn(
            "between_groups", total_of("trips", "trial", "group", "target")
        )
        .groupBy(*_ZONE_COLUMNS)
        .agg(*_zone_aggregates())
        .withColumn("merge", F.max("merge").over(Window.partitionBy("trial", "group")))
    )


@built_once
def _zone_aggregates() -> tuple[Column, ...]:
    """Build the aggregate expressions over a zone's edges to its neighbouring groups."""

    def to_share(trips: Column | str) -> Column:
        return F.try_divide(trips, "ends")

    def build_step(gain: Column, mover_col: str) -> Column:
        return F.struct(gain.alias("gain"), F.col(mover_col).alias("mover"), "target")

    zone_share = to_share("zone_trips")
    group_share = to_share("group_trips")
    target_share = to_share("target_trips")
    is_internal = F.col("target") == F.col("group")
    internal_share = to_share(count_trips_where(is_internal))
    # Move gain = 2 * (excess share with the target group - excess share with the current group).
    best_insertion = F.max(
        F.when(
            ~is_internal,
            build_step(2 * (to_share("trips") - zone_share * target_share), "zone"),
        )
    )
    move = best_insertion.withField(
        "gain",
        best_insertion.gain
        - 2 * (internal_share - zone_share * (group_share - zone_share)),
    )
    # Only merge the smaller group into the larger; otherwise the two would just swap labels.
    target_is_larger = F.array("target_trips", "target") > F.array(
        "group_trips", "group"
    )
    merge = F.max(
        F.when(
            target_is_larger,
            build_step(
                2 * (to_share("between_groups") - group_share * target_share), "group"
            ),
        )
    )
    # Decimal sums are exact, so summation order cannot affect how trials are ranked.
    modularity = (internal_share - zone_share * group_share).cast("decimal(20, 18)")
    return modularity.alias("modularity"), move.alias("move"), merge.alias("merge")
