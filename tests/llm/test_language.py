"""Tests for language identification: Kneser-Ney probabilities, held-out accuracy and rejection."""

import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from kerbflow.llm import language, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    is_held_out,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

ALPHABETS = {"aa": "aeinorst", "bb": "aeiuklmp", "cc": "αβγδεο你😀"}


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(n, 40, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(400)
    ]
    rows += [rows[0], (None, None, "dd"), (1, "123", "dd"), (2, "zzz", None)]
    return language.train(add_conflicting_columns(make_documents_df(spark, rows)))


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability of ``ngram`` from same-order counts."""
    if not ngram:
        return 1 / 2**16
    backoff_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    discounted = max(counts[ngram] - discount, 0)
    return (
        (discounted + discount * len(context_counts) * backoff_prob)
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def extract_four_grams(text):
    padded = f"   {text}   "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def test_cross_entropy_matches_reference(spark):
    texts = [generate_text(n, 30) for n in range(5)]
    model = language.train(
        make_documents_df(spark, [(n, text, "aa") for n, text in enumerate(texts)])
    )
    counts = Counter(ngram for text in texts for ngram in extract_four_grams(text))
    for text in (generate_text(9, 20), "unseen qx"):
        bits = [
            -np.log2(reference_kneser_ney_probability(counts, ngram))
            for ngram in extract_four_grams(text)
        ]
        assert model.cross_entropies([text.upper()])[0, 0] == pytest.approx(
            np.mean(bits)
        )


def test_pruned_model_probabilities_sum_to_one(spark):
    model = language.train(
        make_documents_df(spark, [(1, generate_text(1, 500), "aa")]), max_ngrams=200
    )
    assert 150 < sum(len(level.weights.keys) for level in model.levels["aa"]) <= 200
    for context in ("   ", "a t", "qqq"):
        ngrams = int.from_bytes(context.encode("utf-16-be"), "big") << 16 | np.arange(
            2**16
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_ngrams", [0, 1500])
def test_results_are_independent_of_in_memory_ngram_limit(spark, request, max_ngrams):
    alphabets = {**ALPHABETS, "twin": ALPHABETS["aa"]}
    rows = [
        (n, generate_text(n % 22, 30, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(25)
    ]
    train_df = make_documents_df(
        spark, [*rows, (0, generate_text(0, 30, "абвг"), "ab")]
    )
    texts = [
        generate_text(50, 30, alphabet)
        for alphabet in (*alphabets.values(), "абвг", "aeiwxyz")
    ]
    eval_df = add_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0])] * 2
        )
    )
    full_model = language.train(train_df)
    expected = language.identify(eval_df, full_model).orderBy("doc_id").collect()
    if max_ngrams:
        request.getfixturevalue("salted_joins")

    model = language.train(train_df, max_ngrams=max_ngrams)
    actual = language.identify(eval_df, model).orderBy("doc_id").collect()

    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)
    assert model.limits == pytest.approx(full_model.limits)
    num_in_memory = sum(
        len(level.weights.keys) for levels in model.levels.values() for level in levels
    )
    assert max_ngrams / 2 <= num_in_memory <= max_ngrams


def held_ngrams(model):
    return sum(
        len(level.weights.keys) for levels in model.levels.values() for level in levels
    )


def test_folds_that_fit_in_memory_are_scored_in_batches_without_joins(spark):
    rows = [
        (n, generate_text(n, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(25)
    ]
    full_model = language.train(make_documents_df(spark, rows))
    ngram_budget = 4 * held_ngrams(full_model)

    with mock.patch.object(
        language, "_stored_bits", side_effect=AssertionError("joined")
    ):
        model = language.train(make_documents_df(spark, rows), max_ngrams=ngram_budget)

    assert model.limits == pytest.approx(full_model.limits)


def test_model_batches_respect_ngram_limit(spark):
    columns = ["int(id % 5) AS fold", "'aa' AS lang", "id AS gram", "1L AS count"]
    batches = list(
        language._iter_model_batches(
            language._estimate_weights(spark.range(50).selectExpr(*columns)), 100
        )
    )
    assert [list(batch) for batch in batches] == [[0, 1], [2, 3], [4]]
    assert [sum(map(held_ngrams, batch.values())) for batch in batches] == [80, 80, 40]


def test_stored_weights_are_not_joined_on_language_alone(spark, capsys):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 5, alphabet), lang)
            for lang, alphabet in ALPHABETS.items()
        ],
    )
    model = language.train(docs_df, max_ngrams=0)

    with mock.patch.object(
        language, "materialize", wraps=language.materialize
    ) as materialize_spy:
        predictions = language.identify(docs_df, model).collect()

    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    for call in materialize_spy.call_args_list:
        call.args[0].explain()
    join_keys = re.findall(r"Join \[(.*?)\]", capsys.readouterr().out)
    assert join_keys and all(
        re.search("gram|context|suffix|digest", keys) for keys in join_keys
    )


def test_accepts_known_languages_and_rejects_unknown_language(spark, models):
    alphabets = {**ALPHABETS, "strange": "bcdfgvwxyz"}
    rows = [
        (n, generate_text(n, 40, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(500, 550)
    ]
    predictions = language.identify(make_documents_df(spark, rows), models).collect()

    known_rows = [row for row in predictions if row.lang in ALPHABETS]
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in known_rows)
    assert np.mean([row.accepted for row in known_rows]) > 0.9
    assert not any(row.accepted for row in predictions if row.lang == "strange")


def test_low_resource_languages_accept_only_in_distribution_texts(spark):
    alphabets = {**ALPHABETS, "dd": "абвгдежз"}
    doc_counts = {"aa": 400, "bb": 60, "cc": 8, "dd": 1}
    rows = [
        (n, generate_text(n, 40, alphabets[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    model = language.train(make_documents_df(spark, rows))
    # Synthetic out-of-distribution texts mix a language's alphabet with letters no language uses.
    eval_rows = [
        (n, generate_text(n, 40, alphabets[lang] + extra_letters), lang, source)
        for lang in doc_counts
        for source, extra_letters in (("own", ""), ("strange", "vwxyz"))
        for n in range(500, 530)
    ]

    predictions = language.identify(
        make_documents_df(spark, eval_rows), model
    ).collect()

    assert {row.lang_pred for row in predictions if row.source == "strange"} == set(
        doc_counts
    )
    assert sum(row.accepted for row in predictions if row.source == "strange") == 0
    for lang in ALPHABETS:
        assert (
            np.mean(
                [r.accepted for r in predictions if (r.lang, r.source) == (lang, "own")]
            )
            > 0.8
        )


def test_rejection_threshold_is_quantile_of_out_of_fold_entropies(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n % 24, 8), "aa") for n in range(30)]
    )
    folds = docs_df.selectExpr("text", "pmod(xxhash64(text), 10)").collect()
    entropies = []
    for text, fold in folds:
        counts = Counter(
            ngram
            for other_text, other_fold in folds
            if other_fold != fold
            for ngram in extract_four_grams(other_text)
        )
        bits = [
            -np.log2(reference_kneser_ney_probability(counts, ngram))
            for ngram in extract_four_grams(text)
        ]
        entropies.append(round(np.mean(bits), 3))
    thresholds = language.train(docs_df, rejection_rate=0.25).limits
    assert thresholds == pytest.approx({"aa": np.quantile(entropies, 0.75)})


def test_handles_edge_case_texts(spark, models):
    mixed_text = generate_text(0, 50) + " " + generate_text(0, 200_000, ALPHABETS["bb"])
    rows = [
        *enumerate([None, "", " 12 ½ 😀 _", "δ", mixed_text]),
        (3, "δ"),
        (None, "rose"),
    ]

    predictions = language.identify(
        add_conflicting_columns(make_documents_df(spark, rows)), models
    ).collect()

    assert sorted(models.levels) == sorted(ALPHABETS)
    assert Counter((row.doc_id, row.lang_pred) for row in predictions) == Counter(
        [
            (0, "und"),
            (1, "und"),
            (2, "und"),
            (3, "cc"),
            (3, "cc"),
            (4, "bb"),
            (None, "aa"),
        ]
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )


def test_ties_are_broken_alphabetically_by_language(spark):
    docs_df = make_documents_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    predictions = language.identify(docs_df, language.train(docs_df)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("yy", 0.5)] * 2


def test_empty_training_set_predicts_undetermined(spark):
    model = language.train(make_documents_df(spark, []))
    assert language.identify(make_documents_df(spark, []), model).isEmpty()
    assert (
        language.identify(make_documents_df(spark, [(1, "text")]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = index_by_id(queries.document_languages(spark, sample_dir))
    y_true = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    assert {n: row.held_out for n, row in predictions.items()} == {
        n: is_held_out(n) for n in y_true
    }
    assert (
        np.mean(
            [predictions[n].lang_pred == y_true[n] for n in y_true if is_held_out(n)]
        )
        > 0.97
    )
