"""Tests for the toxicity and quality classifiers: held-out accuracy and edge cases."""

import random
from dataclasses import replace

import numpy as np
import pytest

from kerbflow.llm import quality, queries, toxicity
from kerbflow.llm.training import fit_on_sample
from kerbflow.llm.words import WordSpans
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    is_held_out,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)


def labels(spark, rows, column="toxic"):
    return spark.createDataFrame(rows, f"doc_id long, {column} int")


def read_held_out_labels(data_dir, column):
    rows = read_table_rows(data_dir, "labels")
    return {row["doc_id"]: row[column] for row in rows if is_held_out(row["doc_id"])}


def generate_toxicity_sample(seed, is_toxic):
    """Generate a text with two made-up words that are toxic only when adjacent and in order."""
    phrase = (
        "grub wump"
        if is_toxic
        else random.Random(seed).choice(["wump grub", "grub a wump"])
    )
    return f"{generate_text(seed, 10)} {phrase} {generate_text(seed + 10_000, 10)}"


def generate_quality_sample(seed, grade):
    """Generate a text of grade 0 to 3, corrupting more words for lower grades."""
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    return " ".join(
        f"{word}#$" if rng.random() < (3 - grade) / 4 else word for word in words
    )


@pytest.fixture(scope="module")
def net(spark):
    rows = [(n, generate_toxicity_sample(n, n % 4 == 0)) for n in range(600)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (None, 1),
        (700, None),
        (701, 1),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, (700, None), rows[0]])
    )
    return toxicity.train(docs_df, labels(spark, label_rows))


def test_word_hash_is_independent_of_position():
    words = WordSpans(["", "née, ab—née", "ba ab", "néeds"], "L")
    nee, ab, nee_repeat, ba, ab_repeat, needs = words.hashes()
    assert words.offsets.tolist() == [0, 0, 3, 5, 6]
    assert (nee, ab) == (nee_repeat, ab_repeat) and len({nee, ab, ba, needs}) == 4
    assert words.hashes(3)[0] == words.hashes(3)[5] != nee


def test_sample_respects_size_limits_and_weights_preserve_label_distribution(spark):
    docs_df = make_documents_df(spark, [(n, f"{n:010}") for n in range(1000)])
    labels_df = labels(spark, [(n, int(n < 100)) for n in range(1000)], "label")

    def draw_sample(df, max_bytes=10**6):
        return fit_on_sample(df, labels_df, 2, lambda sample: sample, 100, max_bytes)

    sample = draw_sample(docs_df)

    assert np.bincount(sample.labels).tolist() == [50, 50]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    assert sample.texts == draw_sample(docs_df.coalesce(1)).texts
    assert len(draw_sample(docs_df, max_bytes=305).texts) == 30


def test_wide_filters_learn_word_order(net):
    texts = [generate_toxicity_sample(n, n % 2) for n in range(1000, 1200)]
    assert np.mean((net.probabilities(texts) >= 0.3) == np.arange(200) % 2) > 0.97


def test_toxicity_scoring_handles_edge_cases_and_phrase_at_end_of_long_text(spark, net):
    filler = "a " * 8191
    texts = [
        *EDGE_CASE_TEXTS,
        filler * 12,
        f"{filler * 12}Grub, WUMP!",
        f"{filler}grub wump {filler}",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "")]

    scored = toxicity.with_score(
        add_conflicting_columns(make_documents_df(spark, rows)), net
    ).collect()

    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.score >= 0.3) == [9, 9, 10]
    assert len({row.score for row in scored if not row.text}) == 1


def test_thresholds_are_tuned_per_language(spark, net):
    # Every text scores 0.125, which means toxic in one language and clean in the others.
    constant_model = replace(
        net, output=net.output * 0, output_bias=np.log([0.125 / 0.875])
    )
    languages = ["stern"] * 20 + [None] * 20 + ["rare", "unlabelled"]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(n, "", lang) for n, lang in enumerate(languages)])
    )
    labels_df = labels(spark, [(n, int(languages[n] is not None)) for n in range(41)])

    scores_df = toxicity.with_score(docs_df, constant_model)

    classified_df = toxicity.with_verdict(
        scores_df, toxicity.tune_language_thresholds(scores_df, labels_df)
    )
    assert set(collect_rows(classified_df.select("lang", "threshold", "rejected"))) == {
        ("stern", 0.12, True),
        (None, 0.3, False),
        ("rare", 0.3, False),
        ("unlabelled", 0.3, False),
    }


def test_training_without_labels_gives_no_rejections_and_uniform_grades(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    toxicity_model = toxicity.train(empty_df, labels(spark, []))
    empty_scores_df, scores_df = (
        toxicity.with_score(df, toxicity_model) for df in (empty_df, docs_df)
    )
    thresholds = toxicity.tune_language_thresholds(empty_scores_df, labels(spark, []))
    assert toxicity.with_verdict(empty_scores_df, thresholds).isEmpty()
    assert (
        toxicity.with_verdict(scores_df, thresholds).filter("NOT rejected").count() == 2
    )

    quality_model = quality.train(empty_df, labels(spark, [], "grade"), grades=3)
    assert quality.with_grades(empty_df, quality_model).isEmpty()
    expected_grades = [
        row.expected_grade
        for row in quality.with_grades(docs_df, quality_model).collect()
    ]
    assert expected_grades == pytest.approx([1, 1])


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = index_by_id(queries.toxicity_scores(spark, data_dir))
    y_true = read_held_out_labels(data_dir, "toxic")
    assert all(row.held_out == is_held_out(n) for n, row in predictions.items())
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    true_positives = sum(predictions[n].predicted for n in y_true if y_true[n])
    assert true_positives > 0.9 * sum(y_true.values())
    assert true_positives > 0.9 * sum(predictions[n].predicted for n in y_true)


def test_quality_model_learns_four_ordinal_grades_despite_edge_case_rows(spark):
    rows = [(n, generate_quality_sample(n, n % 4)) for n in range(500)]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)], start=1000),
        (1000, None),
        (None, ""),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows + edge_case_rows))
    labels_df = labels(
        spark, [(n, n % 4) for n in range(400)] + [(1001, None), (1002, 9)], "grade"
    )

    model = quality.train(docs_df, labels_df, grades=4)

    assert np.all(np.diff(model.thresholds) > 0)
    predictions = quality.with_grades(docs_df, model, min_grade=2).collect()
    assert len(predictions) == len(rows + edge_case_rows)
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3
        for row in predictions
    )
    assert len({row.expected_grade for row in predictions if not row.text}) == 1
    held_out = [row for row in predictions if row.doc_id in range(400, 500)]
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 4 for row in held_out]) > 0.9
    )
    assert np.mean([row.selected == (row.doc_id % 4 >= 2) for row in held_out]) > 0.95


def test_quality_selection_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = index_by_id(queries.quality_grades(spark, data_dir))
    y_true = read_held_out_labels(data_dir, "quality")
    assert np.mean([predictions[n].selected for n in y_true if y_true[n]]) > 0.97
    assert np.mean([predictions[n].selected for n in y_true if not y_true[n]]) < 0.1
