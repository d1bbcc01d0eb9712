"""Predict the pickup borough of for-hire trips, most of which are reported without one."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import zero_if_null
from kerbflow.functions.text import base_number
from kerbflow.operators.counting import count_trips, count_trips_where
from kerbflow.operators.joins import join_lookup
from kerbflow.operators.selections import filter_feeds
from kerbflow.schema import FHV
from kerbflow.session import run_concurrently
from kerbflow.sources.scratch import materialize

_OUTPUT_COLUMNS = (
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "do_location_id",
    "pickup_borough",
)
# Smoothing pseudo-count per feature value, split across boroughs according to the class priors.
_PRIOR_TRIPS = 5


def predict_pickup_boroughs(facts: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Return a ``predicted_borough`` for every for-hire trip outside the training set.

    Trains on trips with a known pickup borough, holding out every ``holdout_every``-th day of the
    month. Labelled holdout trips are included in the output so that accuracy can be measured.

    The model is naive Bayes, so training is one aggregation. Null and unseen values are ignored.
    """
    features = _build_feature_columns()
    trips = filter_feeds(facts, FHV).withColumns(features)
    is_train = F.isnotnull("pickup_borough") & (
        F.dayofmonth("pickup_date") % holdout_every != 0
    )
    observations = trips.filter(is_train).unpivot(
        "pickup_borough", list(features), "clue", "value"
    )
    counts = materialize(count_trips(observations, "clue", "value", "pickup_borough"))
    scored = trips.filter(~is_train).select(*_OUTPUT_COLUMNS, *features)

    totals = dict(sorted(count_trips(counts, "pickup_borough").collect()))
    if not totals:
        return scored.select(
            *_OUTPUT_COLUMNS, F.lit(None).cast("string").alias("predicted_borough")
        )
    priors = {
        borough: total / sum(totals.values()) for borough, total in totals.items()
    }

    def build_log_odds(feature: str) -> DataFrame:
        # Materialize separately so a high-cardinality feature can't prevent broadcasting the rest.
        return materialize(
            _compute_feature_log_odds(counts.filter(F.col("clue") == feature), priors)
        )

    for feature, log_odds in zip(
        features, run_concurrently(facts.sparkSession, build_log_odds, features)
    ):
        scored = join_lookup(
            scored, log_odds.toDF(feature, f"{feature}_says"), [feature], "left"
        )
    candidates = []
    for index, (borough, prior) in enumerate(priors.items()):
        score = sum(
            (zero_if_null(F.col(f"{feature}_says")[index]) for feature in features),
            math.log(prior),
        )
        candidates.append(
            F.struct(score.alias("score"), F.lit(borough).alias("borough"))
        )
    prediction = F.array_max(F.array(*candidates))["borough"]
    return scored.select(*_OUTPUT_COLUMNS, prediction.alias("predicted_borough"))


def _build_feature_columns() -> dict[str, Column]:
    base = base_number("dispatching_base_num")
    affiliate = base_number("affiliated_base_number")
    return {
        "base": base,
        # The affiliated base usually equals the dispatching base; avoid counting it twice.
        "other_base": F.nullif(affiliate, base),
        "destination": F.col("dropoff_borough"),
    }


def _compute_feature_log_odds(counts: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Compute each feature value's log-odds contribution per borough, ordered as in ``priors``."""
    weights = [
        F.log1p(
            count_trips_where(F.col("pickup_borough") == borough)
            / (_PRIOR_TRIPS * prior)
        )
        for borough, prior in priors.items()
    ]
    return counts.groupBy("value").agg(F.array(*weights).alias("weights"))
