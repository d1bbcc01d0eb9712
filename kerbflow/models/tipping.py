"""Predict whether a trip paid by card is tipped."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.models.features import (
    LAST_QUARTER_START,
    converged,
    build_feature_hasher,
    split_train_test,
    total_trips,
)
from kerbflow.operators.counting import count_trips
from kerbflow.operators.selections import filter_card_payments
from kerbflow.schema import ROUTE
from kerbflow.sources.scratch import materialize

# Tip amount, tip rate and total amount are excluded to avoid target leakage.
_CATEGORICAL_FEATURES = (
    "trip_type",
    "vendor_id",
    "rate_code_id",
    "pickup_borough",
    "pickup_service_zone",
    "dropoff_borough",
    "dropoff_service_zone",
    "day_type",
    "pickup_hour",
    "part_of_day",
    "fare_band",
)
_OUTPUT_COLUMNS = ("trip_type", "pickup_datetime", *ROUTE, "fare_amount", "tipped")
# L2 penalty: a prior standard deviation of 0.5 on each category's log-odds coefficient.
_PRIOR_PRECISION = 4


def predict_tips(facts: DataFrame, cutoff: date = LAST_QUARTER_START) -> DataFrame:
    """Train on card trips before ``cutoff`` and return ``tip_probability`` for the remaining ones.

    Fits a logistic regression on categorical features, with identical rows grouped and weighted by
    count. Trips with an unknown tip are excluded. Predictions are null without training data.
    """
    tip = F.col("tip_amount")
    eligible_trips = (
        filter_card_payments(facts)
        .filter(tip.isNotNull() & ~F.isnan(tip))
        .withColumns(
            {
                "tipped": tip > 0,
                "part_of_day": F.floor(F.col("pickup_hour") / 6),
                "fare_band": F.floor(F.log2(F.col("fare_amount") + 1)),
            }
        )
    )
    train_df, test_df = split_train_test(eligible_trips, cutoff)
    label = F.col("tipped").cast("double").alias("label")
    train_rollup = materialize(count_trips(train_df, *_CATEGORICAL_FEATURES, label))
    train_size = total_trips(train_rollup)
    if not train_size:
        return test_df.select(
            *_OUTPUT_COLUMNS, F.lit(None).cast("double").alias("tip_probability")
        )

    hasher = build_feature_hasher(_CATEGORICAL_FEATURES)
    estimator = LogisticRegression(
        family="binomial",
        weightCol="trips",
        regParam=_PRIOR_PRECISION / train_size,
        standardization=False,
    )
    model = converged(estimator, hasher.transform(train_rollup))
    return model.transform(hasher.transform(test_df)).select(
        *_OUTPUT_COLUMNS,
        vector_to_array(F.col("probability"))[1].alias("tip_probability")
    )
