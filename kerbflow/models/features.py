"""Shared helpers for trip-level models: time-based train/test split and feature encoding."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import midnight
from kerbflow.schema import DEFAULT_YEAR

LAST_QUARTER_START = date(DEFAULT_YEAR, 10, 1)
SOLVER_TOLERANCE = 1e-6
# The largest maxIter that MLlib accepts, so the tolerance is the only stopping criterion.
_UNLIMITED_ITERATIONS = 2**31 - 1


def split_train_test(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time into train (before ``cutoff``) and test (on or after) sets."""
    is_train = F.col("pickup_datetime") < midnight(cutoff)
    return trips.filter(is_train), trips.filter(~is_train)


def build_feature_hasher(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str] = ()
) -> FeatureHasher:
    """Build a ``features`` vector hasher, which needs no fitting and accepts any value or null."""
    return FeatureHasher(
        inputCols=[*categorical_cols, *numeric_cols],
        categoricalCols=list(categorical_cols),
        outputCol="features",
        numFeatures=1 << 14,
    )


def converged(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit until a solver iteration improves by less than :data:`SOLVER_TOLERANCE`."""
    return (
        estimator.setMaxIter(_UNLIMITED_ITERATIONS)
        .setTol(SOLVER_TOLERANCE)
        .fit(train_df)
    )


def total_trips(rollup: DataFrame) -> int:
    return rollup.agg(F.sum("trips")).first()[0] or 0
