"""Shared classifier training utilities: bounded stratified sampling and an optimizer."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.batches import Batches, free_worker_memory, map_batches
from kerbflow.sources.scratch import materialize, release

Model = TypeVar("Model")

_EXAMPLES_SCHEMA = pa.schema([("text", pa.string()), ("label", pa.int32())])
_MODEL_SCHEMA = pa.schema([("model", pa.binary())])


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts with sample weights that average 1 and restore the class distribution."""

    texts: pa.ChunkedArray
    labels: np.ndarray
    weights: np.ndarray


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    num_classes: int,
    fit_fn: Callable[[TrainingSample], Model],
    max_rows: int,
    max_bytes: int,
) -> Model:
    """Fit a model on a stratified sample of full texts, given ``labels`` (``doc_id``, ``label``).

    Each label from 0 to ``num_classes - 1`` gets an equal share of ``max_rows``, sampled by a hash
    of the id. If the sample exceeds ``max_bytes``, the longest texts are dropped. Out-of-range
    labels, nulls and unmatched ids are ignored. Texts are deduplicated, keeping the highest label.

    ``fit_fn`` runs in a task, which Spark retries on executor loss. Only the model is collected.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(*range(num_classes)))
        .select(
            "doc_id", F.col("label").cast("int"), F.xxhash64("doc_id").alias("draw")
        )
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels = materialize(valid_labels)
    class_counts = valid_labels.agg(
        *(F.count_if(F.col("label") == label) for label in range(num_classes))
    ).first()
    sampled_labels = valid_labels.limit(0)
    rows_per_class = max_rows // num_classes
    for label, class_count in enumerate(class_counts):
        # Downsample first, so the sorting task receives only a few times `rows_per_class` rows.
        sample_filter = F.pmod("draw", max(1, class_count // (2 * rows_per_class))) == 0
        candidates = valid_labels.filter((F.col("label") == label) & sample_filter)
        sampled_labels = sampled_labels.union(
            candidates.orderBy("draw").limit(rows_per_class)
        )
    examples = materialize(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label", "draw", F.xxhash64("text").alias("content"))
    )
    within_byte_limit = (
        examples.groupBy("content")
        .agg(
            F.max("label").alias("label"),
            F.min("draw").alias("draw"),
            F.max(F.octet_length("text")).alias("size"),
        )
        .orderBy("content")
        .limit(max_rows)
        .withColumn("spent", F.sum("size").over(Window.orderBy("size", "content")))
        .filter(F.col("spent") <= max_bytes)
    )
    training_examples = (
        examples.drop("label")
        .join(F.broadcast(within_byte_limit), ["content", "draw"])
        .repartition(1)
        .dropDuplicates(["content"])
        .sortWithinPartitions("content")
        .select(*_EXAMPLES_SCHEMA.names)
    )

    def fit_batches(batches: Batches) -> Model:
        table = pa.Table.from_batches(
            [batch.cast(_EXAMPLES_SCHEMA) for batch in batches], _EXAMPLES_SCHEMA
        )
        targets = table["label"].to_numpy()
        weights = (
            np.array(class_counts)[targets]
            / np.bincount(targets, minlength=num_classes)[targets]
        )
        return fit_fn(
            TrainingSample(
                table["text"], targets, weights * len(targets) / max(weights.sum(), 1)
            )
        )

    def fit_on_executor(batches: Batches) -> Batches:
        free_worker_memory()
        yield pa.record_batch(
            [[pickle.dumps(fit_batches(batches))]], schema=_MODEL_SCHEMA
        )

    model_rows = map_batches(
        training_examples, fit_on_executor, _MODEL_SCHEMA
    ).collect()
    release(valid_labels, examples)
    # Spark launches no task if it knows the sample is empty, so fit on the driver in that case.
    return pickle.loads(model_rows[0].model) if model_rows else fit_batches(iter(()))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place.

    ``damping`` is Adam's epsilon. Parameters whose gradients stay below it are updated slowly,
    which prevents overfitting on rare features.
    """

    def __init__(self, params: np.ndarray, learning_rate: float, damping: float = 1e-4):
        self._values = params
        self._rate = learning_rate
        self._damping = damping
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one update to ``rows`` (default: all). ``gradient`` must cover only those rows."""
        self._steps += 1
        self._mean[rows] = 0.9 * self._mean[rows] + 0.1 * gradient
        self._square[rows] = 0.999 * self._square[rows] + 0.001 * gradient**2
        first_moment = self._mean[rows] / (1 - 0.9**self._steps)
        second_moment = self._square[rows] / (1 - 0.999**self._steps)
        self._values[rows] -= (
            self._rate * first_moment / (np.sqrt(second_moment) + self._damping)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
