"""PII detection using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation
estimates each labeler's accuracy from their agreement, without manual labels. The resulting soft
labels train a logistic span classifier, which also uses features that the labelers ignore.

Text is processed only with Spark built-in functions. Votes and features have low cardinality, so
the whole corpus aggregates to at most 8,640 counts, on which both models are fitted.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.pii_candidates import (
    KINDS,
    LABELERS,
    TRAITS,
    build_candidates,
    find_matches,
)
from kerbflow.llm.training import sigmoid
from kerbflow.operators.costly import with_pushdown_barrier
from kerbflow.sources.scratch import materialize

CERTAIN_KINDS = tuple(kind.name for kind in KINDS if kind.certain)

# Agreement alone cannot distinguish a correct majority from an incorrect one, so add priors that
# labelers are usually correct and that most candidates are not PII.
_BELIEVED_ACCURACY = 0.9
_BELIEVED_PERSONAL = 0.3
_BELIEF_SHARE = 0.2
_ITERATIONS = 50
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class SpanModel:
    """Accuracies of the `LABELERS` and classifier weights for each PII kind.

    Weights are ordered as the intercept, the labeler votes, then the `TRAITS` features.
    """

    reliabilities: dict[str, list[float]]
    weights: dict[str, list[float]]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        map_entries = ", ".join(
            f"'{kind}', array({', '.join(f'{weight!r}D' for weight in weights)})"
            for kind, weights in self.weights.items()
        )
        features = F.array(F.lit(1), *(candidate[name] for name in LABELERS + TRAITS))
        terms = F.zip_with(
            F.expr(f"map({map_entries})")[candidate.kind], features, lambda w, x: w * x
        )
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))


def find_personal_data(
    documents_df: DataFrame,
    threshold: float = 0.6,
    passthrough_cols: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Train a model on ``documents_df`` and detect PII in it, reading each text once.

    Returns one row per input row, with ``passthrough_cols`` and ``spans`` (see `with_spans`).
    """
    candidates_df = materialize(
        _with_candidates(documents_df, F.struct(*passthrough_cols))
    )
    return _classify_candidates(
        candidates_df, _fit_span_model(candidates_df), threshold
    )


def train(documents_df: DataFrame) -> SpanModel:
    """Fit the label model and classifier on all candidates, using the priors if there are none."""
    return _fit_span_model(_with_candidates(documents_df, F.lit(None)))


def with_spans(
    documents_df: DataFrame, model: SpanModel, threshold: float = 0.6
) -> DataFrame:
    """Add ``spans``, each with its ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Offsets are in code points and ``end`` is exclusive. Spans are ordered by kind, then start.
    Valid values of the `CERTAIN_KINDS` are always reported; other candidates need a probability
    of at least ``threshold``. Spans of different kinds may overlap. Null and empty texts have no
    spans, and duplicate rows get identical spans.
    """
    return _classify_candidates(
        _with_candidates(documents_df.drop("spans"), F.struct("*")), model, threshold
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``, merging overlapping spans into the first."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc.end + 1, span.start - acc.end)
        redacted = F.concat(
            acc.text, preceding_text, F.lit("["), F.upper(span.kind), F.lit("]")
        )
        return F.struct(
            F.when(span.start >= acc.end, redacted).otherwise(acc.text).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    def to_sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return F.aggregate(
        F.sort_array(F.transform(spans, to_sort_key)),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )


def reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies from vote patterns and their counts by expectation-maximisation.

    A vote is 1 (PII), -1 (not PII) or 0 (abstain). Abstentions are treated as uninformative.
    """
    vote_counts = counts @ np.abs(votes)
    pseudo_counts = 1 + _BELIEF_SHARE * vote_counts
    accuracies = np.full(votes.shape[1], _BELIEVED_ACCURACY)
    for _ in range(_ITERATIONS):
        pii_probs = _compute_soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            pii_probs * (votes == 1) + (1 - pii_probs) * (votes == -1)
        )
        # Clamp at 0.5 so that an unreliable labeler is ignored rather than inverted.
        accuracies = np.maximum(
            (expected_correct + pseudo_counts * _BELIEVED_ACCURACY)
            / (vote_counts + pseudo_counts),
            0.5,
        )
    return accuracies


def _compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    prior_log_odds = np.log(_BELIEVED_PERSONAL / (1 - _BELIEVED_PERSONAL))
    return sigmoid(prior_log_odds + votes @ np.log(accuracies / (1 - accuracies)))


def _fit_classifier(
    features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the soft labels using Newton's method.

    One synthetic row is added per vote combination to cover those missing from the corpus.
    """
    synthetic_rows = np.zeros((3 ** len(LABELERS), features.shape[1]))
    synthetic_rows[:, : len(LABELERS)] = list(product((-1, 0, 1), repeat=len(LABELERS)))
    features = np.vstack([features, synthetic_rows])
    counts = np.append(counts, np.ones(len(synthetic_rows)))
    targets = _compute_soft_labels(features[:, : len(LABELERS)], accuracies)
    inputs = np.hstack([np.ones((len(features), 1)), features])
    weights = np.zeros(inputs.shape[1])
    penalty = _L2_PENALTY * np.sqrt(counts.sum())
    for _ in range(_ITERATIONS):
        predictions = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predictions - targets)) + penalty * weights
        hessian = (inputs.T * counts * predictions * (1 - predictions)) @ inputs
        weights -= np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
    return weights


def _fit_span_model(candidates_df: DataFrame) -> SpanModel:
    feature_cols = LABELERS + TRAITS
    pattern_counts = (
        candidates_df.select(F.inline("candidates"))
        .groupBy("kind", *feature_cols)
        .count()
        .collect()
    )
    model = SpanModel({}, {})
    for kind in KINDS:
        kind_rows = sorted(row[1:] for row in pattern_counts if row.kind == kind.name)
        table = np.array(kind_rows, float).reshape(-1, len(feature_cols) + 1)
        features, counts = table[:, :-1], table[:, -1]
        accuracies = reliabilities(features[:, : len(LABELERS)], counts)
        model.reliabilities[kind.name] = accuracies.tolist()
        model.weights[kind.name] = _fit_classifier(
            features, counts, accuracies
        ).tolist()
    return model


def _with_candidates(documents_df: DataFrame, passthrough: Column) -> DataFrame:
    text = F.col("text")
    matches = with_pushdown_barrier(
        **{kind.name: find_matches(text, kind) for kind in KINDS}
    )
    candidate_arrays = (
        build_candidates(text, F.col(kind.name), kind) for kind in KINDS
    )
    matches_df = documents_df.select(passthrough.alias("row"), text).select(
        "row", text, matches
    )
    return matches_df.select("row", F.concat(*candidate_arrays).alias("candidates"))


def _classify_candidates(
    candidates_df: DataFrame, model: SpanModel, threshold: float
) -> DataFrame:
    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            *(candidate[name].alias(name) for name in ("kind", "start", "end")),
            (candidate.kind.isin(*CERTAIN_KINDS) & (candidate.regex == 1)).alias(
                "certain"
            ),
            model.probability(candidate).alias("probability"),
        )

    spans = F.filter(
        F.transform("candidates", score_candidate),
        lambda span: span.certain | (span.probability >= threshold),
    )
    return candidates_df.select("row.*", spans.alias("spans"))
