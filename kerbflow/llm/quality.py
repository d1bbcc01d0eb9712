"""Text quality scoring using ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives each document a latent score, and ordered thresholds
map that score to grades: P(grade > g) = sigmoid(score - threshold[g]).
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import iter_text_batches, with_text_scores
from kerbflow.llm.training import Adam, TrainingSample, fit_on_sample, sigmoid
from kerbflow.llm.words import WordSpans, mix64, unicode_categories

_HASH_BITS = 18
_BATCH_BYTES = 2**19
_TRAINING_STEPS = 600
_L2_PENALTY = 1e-5
_GRADES_SCHEMA = pa.schema(
    [("expected_grade", pa.float64()), ("tail_probability", pa.float64())]
)


class SparseFeatures(NamedTuple):
    """CSR-style sparse matrix with one non-empty row per text. ``starts`` holds the row offsets."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # Ascending; one fewer than the number of grades.

    def places(self, features: SparseFeatures) -> np.ndarray:
        return np.add.reduceat(
            self.weights[features.columns] * features.values, features.starts
        )

    def tails(self, features: SparseFeatures) -> np.ndarray:
        """Return P(grade >= g) for each text and each g from 0 to the number of grades."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return sigmoid(self.places(features)[:, None] - cutpoints)


def train(
    documents_df: DataFrame,
    ratings_df: DataFrame,
    grades: int,
    max_rows: int = 15_000,
    max_bytes: int = 2**26,
) -> OrdinalModel:
    """Train on ratings with a ``doc_id`` and a ``grade`` (0 to ``grades - 1``, higher is better).

    Training uses a sample of whole texts, capped at ``max_rows`` and ``max_bytes``; see
    `fit_on_sample`. Null grades are ignored. Without ratings, all grades are equally likely.
    """
    labels_df = ratings_df.select("doc_id", F.col("grade").alias("label"))
    fit_fn = partial(fit, grades=grades)
    return fit_on_sample(documents_df, labels_df, grades, fit_fn, max_rows, max_bytes)


def with_grades(
    documents_df: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    confidence: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``selected``.

    A document is selected if that probability is at least ``confidence``. Grades depend only on
    the full text, so identical texts get identical grades. Null text is treated as empty.
    """

    def score_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tail_probs = model.tails(extract_features(texts))
        return tail_probs[:, 1:].sum(axis=1), tail_probs[:, min_grade]

    scored_df = with_text_scores(documents_df, score_texts, _GRADES_SCHEMA)
    return scored_df.withColumn("selected", F.col("tail_probability") >= confidence)


def fit(sample: TrainingSample, grades: int) -> OrdinalModel:
    """Maximise the L2-penalised likelihood. Gaps are fitted in log space to keep thresholds ordered."""
    label_weights = np.cumsum(np.bincount(sample.labels, sample.weights, grades) + 1.0)
    initial_thresholds = np.log(
        label_weights[:-1] / (label_weights[-1] - label_weights[:-1])
    )
    first_threshold = initial_thresholds[:1].copy()
    log_gaps = np.log(np.diff(initial_thresholds))
    weights = np.zeros(2**_HASH_BITS)

    def build_model() -> OrdinalModel:
        return OrdinalModel(
            weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))
        )

    batches, num_rows = [], 0
    for texts in iter_text_batches(sample.texts, _BATCH_BYTES):
        batches.append(
            (
                extract_features(texts),
                slice(num_rows, num_rows := num_rows + len(texts)),
            )
        )
    optimisers = (
        Adam(weights, 0.05, damping=3e-3),
        Adam(first_threshold, 0.03),
        Adam(log_gaps, 0.02),
    )
    for step in range(_TRAINING_STEPS if batches else 0):
        batch, row_slice = batches[step % len(batches)]
        labels, label_weights = (
            sample.labels[row_slice],
            sample.weights[row_slice] * len(batches) / num_rows,
        )
        tail_probs = build_model().tails(batch)
        p_at_least, p_above = (
            tail_probs[np.arange(len(labels)), labels + offset] for offset in (0, 1)
        )
        score_grad = label_weights * (p_at_least + p_above - 1)
        scale = label_weights / np.maximum(p_at_least - p_above, 1e-12)
        cutpoint_grad = np.bincount(
            labels, scale * p_at_least * (1 - p_at_least), grades + 1
        )
        cutpoint_grad -= np.bincount(
            labels + 1, scale * p_above * (1 - p_above), grades + 1
        )
        increment_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
        entry_grad = np.repeat(
            score_grad, np.diff(batch.starts, append=len(batch.values))
        )
        weight_grad = np.bincount(
            batch.columns, entry_grad * batch.values, len(weights)
        )
        gradients = (
            weight_grad + _L2_PENALTY * weights,
            increment_grad[:1],
            increment_grad[1:] * np.exp(log_gaps),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return build_model()


def extract_features(texts: list[str]) -> SparseFeatures:
    """Extract hashed features: square-root word and word-shape frequencies, plus a length bucket.

    A word's shape combines the Unicode categories of its first and last characters with whether
    it repeats the previous word.
    """
    words = WordSpans(texts, "LMNPS")
    word_counts = np.diff(words.offsets)
    word_hashes = words.hashes()
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), word_counts)
    categories = unicode_categories().view(np.uint16)
    first_category, last_category = (
        categories[words.characters[positions]].astype(np.uint64)
        for positions in (words.starts, words.ends - 1)
    )
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    shape_hashes = mix64(first_category << 32 | last_category << 16 | is_repeat)
    length_hashes = mix64(np.log2(word_counts + 1))

    def pack_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return rows << _HASH_BITS | hashes >> (64 - _HASH_BITS)

    keys = [pack_keys(doc_indices, word_hashes), pack_keys(doc_indices, shape_hashes)]
    unique_keys, key_counts = np.unique(keys, return_counts=True)
    rows = (unique_keys >> _HASH_BITS).astype(np.int64)
    starts = rows.searchsorted(np.arange(len(texts)))
    columns = np.insert(
        unique_keys % 2**_HASH_BITS, starts, length_hashes >> (64 - _HASH_BITS)
    )
    values = np.insert(np.sqrt(key_counts / word_counts[rows]), starts, 0.5)
    return SparseFeatures(
        starts + np.arange(len(texts)), columns.astype(np.int32), values.astype("f4")
    )
