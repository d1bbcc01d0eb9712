"""Tests for source mixing targets and copy counts against hand-computed and reference values."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from kerbflow.llm import queries
from kerbflow.llm.mixing import mix, build_mixing_plan
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([1, 2, 3])))
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                words_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 100, "a": 2, "é": 16, "😀": 0, None: 32}
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]

    plan = build_mixing_plan(make_documents_df(spark, rows), (1, 2, 3)).collect()

    # Of 150 words, "a" is capped at 6. "é" would then get 72 but is capped at 48. The rest is split 1:2.
    assert {row.source: row.target for row in plan} == {
        "B": 32,
        "a": 6,
        "é": 48,
        "😀": 0,
        None: 64,
    }
    assert [row.copies for row in sorted(plan)][1:] == [3, 3, 0, 2]


def test_mix_applies_named_weights_and_reduced_budget(spark):
    rows = [(n, "w", None, ("a", "b", "c", None)[n % 4]) for n in range(4000)]
    mixed_df = mix(make_documents_df(spark, rows), {"a": 3, None: 1}, budget=0.5)
    counts_by_source = dict(collect_rows(mixed_df.groupBy("source").count()))
    assert counts_by_source == {
        "a": pytest.approx(1500, abs=50),
        None: pytest.approx(500, abs=50),
    }


def test_mix_matches_plan_for_edge_case_rows_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    rows = [(n, text, None, ("a", None, "")[n % 3]) for n, text in enumerate(texts)]
    rows += [rows[3], (None, "no id", None, "a")]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))

    plan = build_mixing_plan(docs_df, (1, 2, 3)).collect()
    mixed_df = mix(docs_df.coalesce(1), (1, 2, 3))

    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (r[0], count_words(r[1])) for r in rows
    )
    assert mixed_df.columns == docs_df.columns
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row[0] for row in collect_rows(mixed_df)) == planned_copies


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_zero_targets_and_copies(spark, rows):
    plan_df = build_mixing_plan(make_documents_df(spark, rows), (1, 2, 3))
    assert collect_rows(plan_df.select("target", "copies")) == [(0.0, 0)] * len(rows)


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    plan = index_by_id(queries.source_mix(spark, sample_dir))
    rows_by_source = defaultdict(list)
    for row in read_table_rows(sample_dir, "documents"):
        assert plan[row["doc_id"]].size == count_words(row["text"])
        rows_by_source[row["source"]].append(plan[row["doc_id"]])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }

    for source, target in reference_target_sizes(sizes).items():
        rows, rate = rows_by_source[source], target / sizes[source]
        assert {r.source_size for r in rows} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in rows)
        assert all(
            abs(r.copies - rate) < 1 and r.taken == r.copies * r.size for r in rows
        )
        std_dev = sum(r.size**2 * (rate % 1) * (1 - rate % 1) for r in rows) ** 0.5
        assert abs(sum(r.taken for r in rows) - target) <= 4 * std_dev + 1e-6
