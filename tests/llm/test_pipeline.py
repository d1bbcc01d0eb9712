"""Pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from kerbflow.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents_df, generate_text, add_conflicting_columns
from tests.llm.test_packing import assert_valid_packing

CLEAN = set(range(150))
TOXIC = set(range(150, 200))
LONG_TEXT = generate_text("long", 30_000)


def write_corpus(spark, output_dir, rows, labels):
    add_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = {
        n: generate_text(n, 80) + " grubwump" * (n in TOXIC) for n in CLEAN | TOXIC
    }
    texts |= {
        200: texts[7],
        201: LONG_TEXT,
        202: f"{LONG_TEXT.upper()} and more",
        203: None,
        204: "",
    }
    rows = [
        (n, text, ("aa", None)[n % 2], ("a", "b", None)[n % 3])
        for n, text in texts.items()
    ]
    labels = [(n, int(n in TOXIC)) for n in CLEAN | TOXIC if n % 5]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[9]], labels
    )


def test_each_stage_filters_or_upsamples_expected_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    input_rows = set(collect_rows(docs_df))
    stage_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs_df = docs_df.columns, materialize(stage(spark, docs_df, corpus))
        assert docs_df.columns == columns and set(collect_rows(docs_df)) <= input_rows
        stage_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    non_toxic, exact_deduped, near_deduped, mixed = stage_counts

    assert non_toxic == Counter([*CLEAN, 9, 200, 201, 202, 203, 204])
    assert exact_deduped == non_toxic - Counter([7, 9, 203])
    assert near_deduped == exact_deduped - Counter([202])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 3
    assert_valid_packing(
        corpus_pipeline.run(spark, corpus),
        collect_rows(docs_df.select("doc_id", "text")),
    )


def test_toxicity_filter_keeps_clean_text_sharing_id_with_toxic_text(spark, corpus):
    clean_rows = [(1, generate_text(1, 80)), (None, generate_text(2, 80)), (None, None)]
    toxic_rows = [(doc_id, f"{text} grubwump") for doc_id, text in clean_rows[:2]]
    filtered_df = corpus_pipeline.drop_toxic(
        spark, make_documents_df(spark, clean_rows + toxic_rows), corpus
    )
    assert Counter(collect_rows(filtered_df.select("doc_id", "text"))) == Counter(
        clean_rows
    )


@pytest.mark.parametrize("name", ["exact_dedup", "simhash_near_dedup", "mix_sources"])
def test_stage_results_match_for_salted_and_broadcast_joins(spark, request, name):
    rows = [
        (n, generate_text(n % 3 and n, 20), None, "hot" if n % 4 else None)
        for n in range(300)
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    stage = dict(corpus_pipeline.STAGES)[name]
    expected = Counter(collect_rows(stage(spark, docs_df, "")))
    request.getfixturevalue("salted_joins")
    assert Counter(collect_rows(stage(spark, docs_df, ""))) == expected


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
