"""Predict metered trip duration from trip distance and features known at pickup."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.models.features import (
    LAST_QUARTER_START,
    converged,
    build_feature_hasher,
    split_train_test,
    total_trips,
)
from kerbflow.operators.cleaning import MAX_PLAUSIBLE_MILES, MAX_TRIP_SECONDS
from kerbflow.operators.selections import filter_metered
from kerbflow.schema import ROUTE
from kerbflow.sources.scratch import materialize

_CATEGORICAL_FEATURES = ("trip_type", "time_slot", *ROUTE)
_NUMERIC_FEATURES = ("log_miles", "log_miles_squared")
_OUTPUT_COLUMNS = (
    "trip_type",
    "pickup_datetime",
    *ROUTE,
    "trip_distance",
    "trip_duration_min",
)
# L2 penalty: a location or hour with about this many trips has its effect shrunk by half.
_PRIOR_TRIPS = 3


def predict_durations(trips: DataFrame, cutoff: date = LAST_QUARTER_START) -> DataFrame:
    """Train on trips before ``cutoff`` and return ``predicted_min`` for the remaining trips.

    Fits a ridge regression on log minutes, so location and hour effects are multiplicative and
    outliers, such as a meter left running overnight, have little influence. Unseen locations have
    no effect. Predictions are null if there is no training data.
    """
    log_miles = F.log1p("trip_distance")
    eligible_trips = (
        filter_metered(trips)
        .filter(
            F.isnotnull("dropoff_datetime")
            & (F.col("trip_distance") <= MAX_PLAUSIBLE_MILES)
        )
        .withColumns(
            {
                "time_slot": F.concat_ws(" ", "day_type", "pickup_hour"),
                "log_miles": log_miles,
                "log_miles_squared": log_miles * log_miles,
            }
        )
    )
    train_df, test_df = split_train_test(eligible_trips, cutoff)
    train_rollup = materialize(
        train_df.groupBy(
            *_CATEGORICAL_FEATURES, F.floor(8 * log_miles).alias("distance_band")
        ).agg(
            F.count("*").alias("trips"),
            F.avg(F.log("trip_duration_min")).alias("label"),
            *(F.avg(feature).alias(feature) for feature in _NUMERIC_FEATURES),
        )
    )
    train_size = total_trips(train_rollup)
    if not train_size:
        return test_df.select(
            *_OUTPUT_COLUMNS, F.lit(None).cast("double").alias("predicted_min")
        )

    hasher = build_feature_hasher(_CATEGORICAL_FEATURES, _NUMERIC_FEATURES)
    estimator = LinearRegression(
        weightCol="trips", regParam=_PRIOR_TRIPS / train_size, standardization=False
    )
    model = converged(estimator, hasher.transform(train_rollup))
    log_min = F.lit(math.log(1 / 60))
    log_max = F.lit(math.log(MAX_TRIP_SECONDS / 60))
    minutes = F.exp(F.least(F.greatest("prediction", log_min), log_max))
    return model.transform(hasher.transform(test_df)).select(
        *_OUTPUT_COLUMNS, minutes.alias("predicted_min")
    )
