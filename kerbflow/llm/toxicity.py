"""Toxicity scoring with a convolutional network and per-language rejection thresholds."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm import convnet
from kerbflow.llm.batches import with_text_scores
from kerbflow.llm.convnet import ConvNet
from kerbflow.llm.grouping import look_up
from kerbflow.llm.training import fit_on_sample
from kerbflow.operators.joins import join_lookup
from kerbflow.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100
# Regularization: a language's threshold shifts by 0.1 only if that avoids about one error.
_THRESHOLD_SHIFT_PENALTY = 5.0
_SCORE_SCHEMA = pa.schema([("score", pa.float64())])


def train(
    documents: DataFrame,
    labels: DataFrame,
    widths: tuple[int, ...] = (1, 2, 3),
    dimensions: int = 16,
    epochs: int = 3,
    max_rows: int = 16_000,
    max_bytes: int = 2**26,
    seed: int = 0,
) -> ConvNet:
    """Train the classifier using the ``doc_id`` and 0/1 ``toxic`` columns of ``labels``.

    Training uses a sample of full texts, capped at ``max_rows`` and ``max_bytes``; see
    `fit_on_sample`. Null labels are ignored. Without any labelled text, every score is near zero.
    """
    training_labels = labels.select("doc_id", F.col("toxic").alias("label"))
    fit_fn = partial(
        convnet.train, widths=widths, dimensions=dimensions, epochs=epochs, seed=seed
    )
    return fit_on_sample(documents, training_labels, 2, fit_fn, max_rows, max_bytes)


def with_score(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic. No other column affects it.

    Null and empty texts score like out-of-vocabulary text, and identical texts get the same score.
    """
    return with_text_scores(
        documents, lambda texts: [model.probabilities(texts)], _SCORE_SCHEMA
    )


def tune_language_thresholds(
    scores: DataFrame, labels: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes error cost on all labelled documents.

    ``scores`` is a materialized table of ``doc_id``, ``lang`` and ``score``, which keeps text out
    of the join. ``default_threshold`` sets the error costs: it would be optimal for perfectly
    calibrated scores. Languages with few labels stay close to it. Null counts as its own language.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    labelled_scores = join_lookup(
        scores.select("doc_id", "lang", "score"), valid_labels, ["doc_id"]
    )
    # Rejection costs `default_threshold` if clean, and saves `1 - default_threshold` if toxic.
    bin_costs = labelled_scores.groupBy(
        "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    ).agg(
        F.sum(F.lit(default_threshold).cast("decimal(9,6)") - F.col("toxic")).alias(
            "cost"
        )
    )
    threshold = F.col("candidate") / _THRESHOLD_STEPS
    rejection_cost = F.sum(
        F.when(F.col("step") >= F.col("candidate"), F.col("cost")).otherwise(0)
    )
    total_cost = F.col("cost") + _THRESHOLD_SHIFT_PENALTY * F.abs(
        threshold - default_threshold
    )
    return materialize(
        bin_costs.withColumn(
            "candidate", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "candidate")
        .agg(rejection_cost.alias("cost"))
        .withColumn(
            "rank",
            F.rank().over(Window.partitionBy("lang").orderBy(total_cost, "candidate")),
        )
        .filter("rank = 1")
        .select("lang", threshold.alias("threshold"))
    )


def with_verdict(
    scores: DataFrame,
    thresholds: DataFrame,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``threshold`` by ``lang`` (falling back to ``default_threshold``) and ``rejected``."""
    return (
        look_up(scores.drop("threshold"), thresholds, ["lang"])
        .withColumn("threshold", F.coalesce("threshold", F.lit(default_threshold)))
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )
