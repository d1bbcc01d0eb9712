"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Spark counts the n-grams in all training texts and computes the smoothed weights (Chen and Goodman,
1999). Each text is assigned the language with the lowest cross-entropy, in bits per character.

Characters are UTF-16 code units. An n-gram is hashed by packing its code units into 64 bits, so
hashes never collide. Masking a hash gives its suffix, and shifting it gives its context.

Models are never pruned. The most frequent contexts are sent to tasks with all their n-grams. A
text's remaining n-grams are counted and joined to the materialized weights.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    with_text_scores,
)
from kerbflow.llm.grouping import look_up
from kerbflow.operators.conform import union_all
from kerbflow.operators.joins import join_lookup, unique_column_name
from kerbflow.sources.scratch import materialize, release

UNDETERMINED = "und"
ORDER = 4

_UNIT_BITS = 16
_COUNTING_BYTES = 2**22
_SCORING_BYTES = 2**21
_CLASSES_PER_HALVING = 16
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
# Models are keyed by their held-out fold. This key marks models trained on all folds.
_NO_FOLD = -1
_LEVEL_KEYS = ("fold", "lang", "order")
_COUNTS_SCHEMA = pa.schema(
    [
        ("lang", pa.string()),
        ("fold", pa.int32()),
        ("gram", pa.int64()),
        ("count", pa.int64()),
    ]
)
_TEXT_KEYS = ("fold", "lang", "digest")
_PARTIAL_SCORES_SCHEMA = pa.schema(
    [
        ("fold", pa.int32()),
        ("lang", pa.string()),
        ("digest", pa.binary()),
        ("characters", pa.int64()),
        ("lettered", pa.bool_()),
        ("length", pa.int64()),
        ("bits", pa.list_(pa.float64())),
        ("grams", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
    ]
)
_PREDICTIONS_SCHEMA = pa.schema(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("cross_entropy", pa.float64()),
        ("accepted", pa.bool_()),
    ]
)


class NgramLookup(NamedTuple):
    """Mapping from n-gram hash to value, using binary search over sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class NgramLevel(NamedTuple):
    """Parameters for one n-gram order: P(char | context) = weight + backoff * lower-order P."""

    weights: NgramLookup  # Keyed by n-gram
    backoffs: NgramLookup  # Keyed by context


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram levels (unigrams first) and cross-entropy rejection thresholds.

    If the models do not fit in memory, ``levels`` holds only the most frequent contexts and
    ``stored`` is a scratch table of all n-grams. Texts must then be scored with `identify` in the
    same session.
    """

    levels: dict[str, list[NgramLevel]]
    limits: dict[str, float] = field(default_factory=dict)
    stored: DataFrame | None = None

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | context) for each language and n-gram, using ``levels``."""
        suffixes_by_order = []
        for order in range(ORDER, 0, -1):
            ngrams, indices = np.unique(
                ngrams & _suffix_mask(order), return_inverse=True
            )
            suffixes_by_order.insert(0, (ngrams, indices))
        result = []
        for levels in self.levels.values():
            probs = 1 / 2**_UNIT_BITS
            for (weights, backoffs), (ngrams, indices) in zip(
                levels, suffixes_by_order
            ):
                backoff = backoffs.get(ngrams >> _UNIT_BITS, 1.0)
                probs = (weights.get(ngrams, 0.0) + backoff * probs)[indices]
            result.append(probs)
        return np.array(result)

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Return the cross-entropy, in bits per character, for each text and language."""
        if self.stored is not None:
            raise ValueError(
                "these models are not wholly in memory; score texts with identify"
            )
        unique_ngrams, indices, offsets = _factorize_ngrams(texts)
        bits = -np.log2(self.probabilities(unique_ngrams))
        return _sum_bits_per_text(bits, indices, offsets) / np.diff(offsets)[:, None]

    def predict(self, texts: list[str]) -> list:
        """Return the prediction columns that `identify` adds."""
        is_scorable = _has_letters(texts) & bool(self.levels)
        entropies = (
            self.cross_entropies(texts)
            if is_scorable.any()
            else np.zeros((len(texts), 1))
        )
        return self._decide(entropies, np.array(list(map(len, texts))), is_scorable)

    def _decide(
        self, entropies: np.ndarray, char_counts: np.ndarray, is_scorable: np.ndarray
    ) -> list:
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        labels = np.array([*self.levels, UNDETERMINED], object)[
            np.where(is_scorable, best_index, -1)
        ]
        # Characters are highly correlated, so scale evidence by the square root of the text length.
        scale = np.sqrt(char_counts)[:, None]
        posterior = 1 / np.exp2((min_entropy[:, None] - entropies) * scale).sum(axis=1)
        accepted = is_scorable & (
            min_entropy <= [self.limits.get(lang, np.inf) for lang in labels]
        )
        return [
            labels,
            posterior * is_scorable,
            pa.array(min_entropy, mask=~is_scorable),
            accepted,
        ]

    @cached_property
    def _contexts(self) -> NgramLookup:
        keys = np.unique(
            np.concatenate(
                [levels[-1].backoffs.keys for levels in self.levels.values()]
            )
        )
        return NgramLookup(keys, np.ones(len(keys), bool))

    def _parts(self, texts: list[str], fully_in_memory: bool) -> list:
        """Return each text's n-gram count, in-memory bits, and unscored n-grams with counts."""
        unique_ngrams, indices, offsets = _factorize_ngrams(texts)
        in_memory = self._contexts.get(unique_ngrams >> _UNIT_BITS, fully_in_memory)
        bits = np.zeros((len(self.levels), len(unique_ngrams)))
        bits[:, in_memory] = -np.log2(self.probabilities(unique_ngrams[in_memory]))
        unscored = np.flatnonzero((~in_memory).take(indices))
        text_indices = offsets.searchsorted(unscored, "right") - 1
        pairs, counts = np.unique(
            text_indices * len(unique_ngrams) + indices[unscored], return_counts=True
        )
        list_offsets = pairs.searchsorted(
            np.arange(len(offsets)) * len(unique_ngrams)
        ).astype(np.int32)
        return [
            np.diff(offsets),
            _sum_bits_per_text(bits, indices, offsets).tolist(),
            pa.ListArray.from_arrays(
                list_offsets, unique_ngrams[pairs % len(unique_ngrams)]
            ),
            pa.ListArray.from_arrays(list_offsets, counts),
        ]


def train(
    documents: DataFrame, rejection_rate: float = 0.01, max_ngrams: int = 2_000_000
) -> LanguageModels:
    """Train language models on the full ``text`` of every document with a non-null ``lang``.

    At most ``max_ngrams`` n-grams are sent to each task, and the rest stay in Spark. This bounds
    memory use without affecting scores.

    Rejection thresholds are calibrated by 10-fold cross-validation. Each language's threshold
    rejects ``rejection_rate`` of its own texts. Languages with too few texts use an estimate pooled
    across all languages. Texts without letters are ignored, and duplicate rows are all counted.
    """
    fold = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS).cast("int")
    texts_df = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts_df = texts_df.select("lang", fold.alias("fold"), "text")
    train_counts = (
        F.sum(F.when(F.col("fold") != n, F.col("count")))
        for n in range(_CALIBRATION_FOLDS)
    )
    counts_df = map_batches(texts_df, _count_ngrams, _COUNTS_SCHEMA).groupBy(
        "lang", "gram"
    )
    counts_df = materialize(
        counts_df.agg(
            F.sum("count").alias("count"), F.array(*train_counts).alias("outside")
        )
    )
    full_weights_df = _estimate_weights(counts_df.withColumn("fold", F.lit(_NO_FOLD)))
    fold_counts_df = counts_df.select(
        "lang", "gram", F.posexplode("outside").alias("fold", "count")
    )
    fold_weights_df = _estimate_weights(fold_counts_df.dropna())
    release(counts_df)
    scores_df = _compute_calibration_scores(
        texts_df, _iter_model_batches(fold_weights_df, max_ngrams)
    )
    [models_by_fold] = _iter_model_batches(full_weights_df, max_ngrams)
    models = models_by_fold.get(_NO_FOLD, LanguageModels({}))
    thresholds = _compute_rejection_thresholds(
        scores_df, list(models.levels), rejection_rate
    )
    release(scores_df, fold_weights_df)
    if models.stored is None:
        release(full_weights_df)
    return replace(models, limits=thresholds)


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (posterior), ``cross_entropy`` and ``accepted`` columns.

    Each text is scored as a whole, and ties are broken by language name. If the cross-entropy
    exceeds the predicted language's threshold, the prediction is kept but not accepted. If a text
    is null or has no letters, or the models are empty, it gets ``und`` with score 0 and is not
    accepted.
    """
    if models.stored is None:
        return with_text_scores(
            documents, models.predict, _PREDICTIONS_SCHEMA, _SCORING_BYTES
        )

    classifier = LanguageModels({lang: [] for lang in models.levels}, models.limits)
    schema = pa.schema(
        [("digest", pa.binary()), ("found", pa.struct(_PREDICTIONS_SCHEMA))]
    )

    def classify_batches(batches: Batches) -> Batches:
        for batch in batches:
            entropies = (
                batch["entropies"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(classifier.levels))
            )
            is_scorable = batch["lettered"].to_numpy(zero_copy_only=False)
            columns = classifier._decide(
                entropies, batch["characters"].to_numpy(), is_scorable
            )
            predictions = pa.record_batch(
                columns, schema=_PREDICTIONS_SCHEMA
            ).to_struct_array()
            yield pa.record_batch([batch["digest"], predictions], schema=schema)

    placeholders = {"fold": F.lit(_NO_FOLD), "lang": F.lit(UNDETERMINED)}
    entropies_df = _compute_cross_entropies(
        [(documents.select("text").withColumns(placeholders), {_NO_FOLD: models})]
    )
    digest_col, prediction_col = (
        unique_column_name(name, documents) for name in schema.names
    )
    predictions_df = materialize(
        map_batches(entropies_df, classify_batches, schema).toDF(
            digest_col, prediction_col
        )
    )
    release(entropies_df)
    return (
        look_up(
            documents.withColumn(digest_col, _text_digest()),
            predictions_df,
            [digest_col],
        )
        .withColumns(
            {name: F.col(prediction_col)[name] for name in _PREDICTIONS_SCHEMA.names}
        )
        .drop(digest_col, prediction_col)
    )


def _suffix_mask(order: int) -> int:
    """Return a bitmask that selects the last ``order`` characters of a signed hash."""
    return -1 if order * _UNIT_BITS == 64 else 2 ** (order * _UNIT_BITS) - 1


def _ngram_suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(_suffix_mask(order))


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _has_letters(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts], bool)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a table mapping UTF-16 units to lowercase, digits to "0" and whitespace to a space."""
    characters = map(chr, range(2**_UNIT_BITS))
    normalized = (
        "0" if c.isdigit() else " " if c.isspace() else c.lower()[0] for c in characters
    )
    return np.array(list(map(ord, normalized)), ">u2")


def _hash_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the space-padded texts and the number of n-grams per text."""
    padding = (" " * (ORDER - 1)).encode("utf-16-le")
    encoded = [text.encode("utf-16-le") + padding for text in texts]
    units = _build_normalization_table().take(
        np.frombuffer(b"".join([padding, *encoded]), "<u2")
    )
    sliding_windows = np.ndarray(
        len(units) - ORDER + 1, ">i8", units, strides=units.itemsize
    )
    return sliding_windows.astype(np.int64), np.array(
        [len(text) // 2 for text in encoded]
    )


def _factorize_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique n-grams, each occurrence's index into them, and the text offsets."""
    ngrams, lengths = _hash_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return encoded.dictionary.to_numpy(), indices, lengths_to_offsets(lengths)


def _sum_bits_per_text(
    bits: np.ndarray, places: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Aggregate a (language, unique n-gram) matrix of bits into (text, language) totals."""
    return np.array([np.add.reduceat(row.take(places), offsets[:-1]) for row in bits]).T


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _COUNTING_BYTES):
            groups = defaultdict(list)
            for lang, fold, text in zip(*batch[row_slice].to_pydict().values()):
                groups[lang, fold].append(text)
            for group_key, texts in groups.items():
                ngrams, counts = pc.value_counts(_hash_ngrams(texts)[0]).flatten()
                key_columns = [pa.repeat(key, len(ngrams)) for key in group_key]
                yield pa.record_batch(
                    [*key_columns, ngrams, counts], schema=_COUNTS_SCHEMA
                )


def _estimate_weights(counts_df: DataFrame) -> DataFrame:
    """Materialize each ``fold``'s smoothed weights from the ``count`` per ``lang`` and ``gram``."""
    # Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    level_df = counts_df.select(
        "fold", "lang", "gram", "count", F.col("count").alias("occurrences")
    )
    all_levels_df = level_df.withColumn("order", F.lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        level_df = level_df.groupBy(
            "fold", "lang", _ngram_suffix(order).alias("gram")
        ).agg(F.count("*").alias("count"), F.sum("occurrences").alias("occurrences"))
        all_levels_df = all_levels_df.union(level_df.withColumn("order", F.lit(order)))
    all_levels_df = materialize(all_levels_df)
    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discounts_df = materialize(
        all_levels_df.groupBy(*_LEVEL_KEYS).agg(
            (n1 / (n1 + 2 * n2)).alias("discount"),
            F.sum("occurrences").alias("characters"),
        )
    )
    # Window partitions are bounded: a context has at most one row per UTF-16 unit and language.
    context_keys = ("fold", "order", "context")
    context_window = Window.partitionBy(*context_keys, "lang")
    total, occurrences = (
        F.sum(name).over(context_window) for name in ("count", "occurrences")
    )
    rarity = F.floor(_CLASSES_PER_HALVING * F.log2(F.col("characters") / occurrences))
    weights_df = materialize(
        look_up(all_levels_df, discounts_df, _LEVEL_KEYS)
        .withColumn("context", F.shiftright("gram", _UNIT_BITS))
        .repartition(*context_keys)
        .select(
            *_LEVEL_KEYS,
            "gram",
            "context",
            ((F.col("count") - F.col("discount")) / total).alias("weight"),
            (F.col("discount") * F.count("*").over(context_window) / total).alias(
                "backoff"
            ),
            rarity.alias("rarity"),
        )
        # A context is sent to tasks for all languages or none, and always with its suffixes.
        .withColumn("rarity", F.min("rarity").over(Window.partitionBy(*context_keys)))
    )
    release(all_levels_df, discounts_df)
    return weights_df


def _iter_model_batches(
    weights_df: DataFrame, max_ngrams: int
) -> Iterator[dict[int, LanguageModels]]:
    """Yield models keyed by fold, in batches of at most ``max_ngrams`` in-memory n-grams.

    Splitting that budget across all folds at once would force most n-gram lookups through joins.
    """
    buckets_by_fold = defaultdict(list)
    for fold, *bucket in sorted(weights_df.groupBy("fold", "rarity").count().collect()):
        buckets_by_fold[fold].append(bucket)
    languages_df = (
        weights_df.filter(F.col("order") == 1)
        .groupBy("fold")
        .agg(F.collect_set("lang"))
    )
    batch, remaining_capacity = {}, max_ngrams
    for fold, languages in sorted(languages_df.collect()):
        # Load whole rarity buckets, most frequent first, for as long as they fit the budget.
        rarities, sizes = np.array(buckets_by_fold[fold]).T
        fits = sizes.cumsum() <= max_ngrams
        if batch and sizes[fits].sum() > remaining_capacity:
            yield batch
            batch, remaining_capacity = {}, max_ngrams
        should_load = (F.col("fold") == fold) & F.col("rarity").isin(
            rarities[fits].tolist()
        )
        stored = None if fits.all() else weights_df
        batch[fold] = LanguageModels(
            _collect_levels(weights_df.filter(should_load), languages), stored=stored
        )
        remaining_capacity -= sizes[fits].sum()
    yield batch


def _collect_levels(
    weights_df: DataFrame, languages: list[str]
) -> dict[str, list[NgramLevel]]:
    table = (
        weights_df.select("lang", "order", "gram", "weight", "backoff")
        .toArrow()
        .sort_by("gram")
    )

    def build_level(lang: str, order: int) -> NgramLevel:
        rows = table.filter((pc.field("lang") == lang) & (pc.field("order") == order))
        ngrams = rows["gram"].to_numpy()
        weights = rows["weight"].to_numpy()
        contexts, first_indices = np.unique(ngrams >> _UNIT_BITS, return_index=True)
        backoffs = rows["backoff"].to_numpy()[first_indices]
        return NgramLevel(NgramLookup(ngrams, weights), NgramLookup(contexts, backoffs))

    return {
        lang: [build_level(lang, n + 1) for n in range(ORDER)]
        for lang in sorted(languages)
    }


def _stored_bits(
    ngrams_df: DataFrame, stored: DataFrame, languages_by_fold: dict[int, list[str]]
) -> DataFrame:
    """Materialize the per-language ``bits`` for each distinct ``fold`` and ``gram``.

    Weights and backoffs are aggregated into sparse maps keyed by language, so each n-gram matches
    at most one row of each and the joins do not fan out.
    """
    suffixes = (
        F.struct(F.lit(order).alias("order"), _ngram_suffix(order).alias("gram"))
        for order in range(1, ORDER + 1)
    )

    def build_language_maps(key_col: str, value_col: str) -> DataFrame:
        language_map = F.map_from_entries(F.collect_set(F.struct("lang", value_col)))
        return stored.groupBy("fold", "order", key_col).agg(
            language_map.alias(value_col)
        )

    terms_df = materialize(
        ngrams_df.select("fold", F.inline(F.array(*suffixes)))
        .distinct()
        .withColumn("context", F.shiftright("gram", _UNIT_BITS))
        .join(build_language_maps("gram", "weight"), ["fold", "order", "gram"], "left")
        .join(
            build_language_maps("context", "backoff"),
            ["fold", "order", "context"],
            "left",
        )
    )

    def interpolate(lang: Column, lower_order_prob: Column | float) -> Column:
        weight = F.coalesce(F.try_element_at("weight", lang), F.lit(0.0))
        return (
            weight
            + F.coalesce(F.try_element_at("backoff", lang), F.lit(1.0))
            * lower_order_prob
        )

    languages = F.create_map(
        *(F.lit(item) for entry in languages_by_fold.items() for item in entry)
    )[F.col("fold")]
    unigram_probs = F.transform(
        languages, lambda lang: interpolate(lang, 1 / 2**_UNIT_BITS)
    )
    level_df = terms_df.filter(F.col("order") == 1).select(
        "fold", "gram", unigram_probs.alias("chances")
    )
    for order in range(2, ORDER + 1):
        # Join skew is bounded: a suffix has at most one row per UTF-16 unit.
        level_df = (
            terms_df.filter(F.col("order") == order)
            .withColumn("suffix", _ngram_suffix(order - 1))
            .join(level_df.withColumnRenamed("gram", "suffix"), ["fold", "suffix"])
            .select(
                "fold",
                "gram",
                F.zip_with(languages, "chances", interpolate).alias("chances"),
            )
        )
    bits = F.transform("chances", lambda prob: -F.log2(prob))
    result_df = materialize(level_df.select("fold", "gram", bits.alias("bits")))
    release(terms_df)
    return result_df


def _split_by_fold(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into size-limited slices that each contain a single fold."""
    for batch in batches:
        for fold in batch["fold"].unique():
            rows = batch.filter(pc.equal(batch["fold"], fold))
            for row_slice in iter_slices(rows["text"], _SCORING_BYTES):
                yield fold.as_py(), rows[row_slice]


def _compute_partial_scores(
    texts_df: DataFrame, models_by_fold: dict[int, LanguageModels]
) -> DataFrame:
    """Materialize partial scores for each distinct text, using its fold's in-memory n-grams."""
    fully_in_memory = {
        fold: models.stored is None for fold, models in models_by_fold.items()
    }
    task_models = {
        fold: replace(models, stored=None) for fold, models in models_by_fold.items()
    }

    def score_batches(batches: Batches) -> Batches:
        for fold, rows in _split_by_fold(batches):
            texts = rows["text"].fill_null("").to_pylist()
            metadata = [
                *rows.select(_TEXT_KEYS).columns,
                list(map(len, texts)),
                _has_letters(texts),
            ]
            yield pa.record_batch(
                [*metadata, *task_models[fold]._parts(texts, fully_in_memory[fold])],
                schema=_PARTIAL_SCORES_SCHEMA,
            )

    # Deduplicate texts so that duplicates neither inflate the sums nor create hot keys.
    first_values = (
        F.first(name).alias(name)
        for name in _PARTIAL_SCORES_SCHEMA.names
        if name not in _TEXT_KEYS
    )
    grouped = map_batches(
        texts_df.withColumn("digest", _text_digest()),
        score_batches,
        _PARTIAL_SCORES_SCHEMA,
    ).groupBy(*_TEXT_KEYS)
    return materialize(grouped.agg(F.count("*").alias("copies"), *first_values))


def _compute_cross_entropies(
    scoring_batches: Iterable[tuple[DataFrame, dict[int, LanguageModels]]],
) -> DataFrame:
    """Materialize the ``copies`` count and per-language ``entropies`` for each distinct text.

    Each batch pairs texts with the models for each text's ``fold``. All models must come from the
    same `_estimate_weights` call.
    """
    scratch_dfs = []
    languages_by_fold = {}
    stored = None
    for texts_df, models_by_fold in scoring_batches:
        scratch_dfs.append(_compute_partial_scores(texts_df, models_by_fold))
        for fold, models in models_by_fold.items():
            if models.stored is not None:
                languages_by_fold[fold], stored = list(models.levels), models.stored
    scores_df = union_all(scratch_dfs)
    bits = F.col("bits")
    if stored is not None:
        ngram_counts = F.inline(F.arrays_zip("grams", "counts")).alias("gram", "count")
        unscored_df = scores_df.select(*_TEXT_KEYS, ngram_counts)
        ngram_bits_df = _stored_bits(unscored_df, stored, languages_by_fold)
        max_languages = max(map(len, languages_by_fold.values()))
        # Use the same summation order for every language so that ties remain exact.
        sums = F.array(
            *(F.sum(F.col("count") * F.get("bits", i)) for i in range(max_languages))
        )
        remaining_bits_df = materialize(
            join_lookup(unscored_df, ngram_bits_df, ["fold", "gram"])
            .groupBy(*_TEXT_KEYS)
            .agg(sums.alias("rest"))
        )
        scores_df = join_lookup(
            scores_df.drop("grams", "counts"), remaining_bits_df, _TEXT_KEYS, "left"
        )
        bits = F.transform(
            "bits",
            lambda partial_bits, i: partial_bits
            + F.coalesce(F.get("rest", i), F.lit(0)),
        )
        scratch_dfs += [ngram_bits_df, remaining_bits_df]
    entropies = F.transform(bits, lambda total: total / F.col("length")).alias(
        "entropies"
    )
    result_df = materialize(
        scores_df.select(*_TEXT_KEYS, "copies", "characters", "lettered", entropies)
    )
    release(*scratch_dfs)
    return result_df


def _compute_calibration_scores(
    texts_df: DataFrame, model_batches: Iterable[dict[int, LanguageModels]]
) -> DataFrame:
    """Count ``texts`` by ``lang`` and held-out cross-entropy (``bits`` per character)."""

    def has_model(models_by_fold: dict[int, LanguageModels]) -> Column:
        # A language that appears in only one fold has no model when that fold is held out.
        condition = F.lit(False)
        for fold, models in models_by_fold.items():
            condition |= (F.col("fold") == fold) & F.col("lang").isin(*models.levels)
        return condition

    entropies_df = _compute_cross_entropies(
        (texts_df.filter(has_model(batch)), batch) for batch in model_batches
    )
    # Round to limit the number of distinct values the exact percentile holds in memory.
    bits = F.round(F.array_min("entropies"), 3).alias("bits")
    scores_df = materialize(
        entropies_df.groupBy("lang", bits).agg(F.sum("copies").alias("texts"))
    )
    release(entropies_df)
    return scores_df


def _compute_rejection_thresholds(
    scores_df: DataFrame, languages: list[str], rejection_rate: float
) -> dict[str, float]:
    """Return a finite cross-entropy rejection threshold for every language.

    A small sample can estimate a language's median and standard deviation but not its tail. In that
    case, the margin above the median is pooled across all texts, in bits or in standard deviations,
    whichever is wider. A language without scores uses the global threshold or, if there are no
    scores at all, the cross-entropy of a uniform distribution over characters.
    """

    def weighted_quantile(value: Column, q: float = 1 - rejection_rate) -> Column:
        return F.percentile(value, q, F.col("texts"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("texts")) / F.sum("texts")

    bits = F.col("bits")
    stats_df = scores_df.groupBy("lang").agg(
        F.sum("texts").alias("scored"),
        weighted_quantile(bits, 0.5).alias("median"),
        F.sqrt(F.abs(weighted_mean(bits**2) - weighted_mean(bits) ** 2)).alias(
            "spread"
        ),
        weighted_quantile(bits).alias("limit"),
    )
    deviation = bits - F.col("median")
    tail_quantiles = map(
        weighted_quantile, (bits, deviation, F.try_divide(deviation, "spread"))
    )
    global_threshold, margin_bits, margin_stddevs = (
        scores_df.join(F.broadcast(stats_df), "lang").agg(*tail_quantiles).first()
    )
    thresholds = dict.fromkeys(
        languages, float(_UNIT_BITS) if global_threshold is None else global_threshold
    )
    for lang, num_texts, median, stddev, threshold in stats_df.collect():
        margin = max(margin_bits, (margin_stddevs or 0) * stddev)
        thresholds[lang] = (
            threshold if num_texts >= _MIN_CALIBRATION_TEXTS else median + margin
        )
    return thresholds
