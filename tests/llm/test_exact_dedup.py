"""Tests for block-wise exact deduplication against a reference that groups by the full text."""

from collections import Counter
from itertools import product

import pytest

from kerbflow.llm import queries
from kerbflow.llm.equivalent_sql import EXACT_DUPLICATES
from kerbflow.llm.exact_dedup import exact_duplicate_groups
from kerbflow.llm.selection import filter_documents
from tests.comparing import assert_same_table, collect_rows, run_plain_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)


def reference_duplicate_groups(rows):
    result = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        result[doc_id, keep_id, len(group_ids), doc_id == keep_id] += 1
    return result


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_prefixes_and_reordered_blocks_are_not_duplicates(spark, block_bytes):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("a\x00", repeat=length)
    ]
    rows = list(enumerate([*texts, *texts[::3], "é", "è", "é"]))
    groups_df = exact_duplicate_groups(make_documents_df(spark, rows), block_bytes)
    assert Counter(collect_rows(groups_df)) == reference_duplicate_groups(rows)


def test_handles_edge_case_texts_null_and_duplicate_ids_and_skew(spark):
    long_text = generate_text(1, 80_000)
    hot_text = generate_text(2, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        f"{long_text}.",
        f"{long_text[:-1]}.",
        *[hot_text] * 40,
        hot_text[:16384],
    ]
    rows = [*enumerate(texts), (3, "one"), (4, "other"), (None, "one"), (None, "alone")]
    groups_df = exact_duplicate_groups(
        add_conflicting_columns(make_documents_df(spark, rows)), 16384
    )
    assert Counter(collect_rows(groups_df)) == reference_duplicate_groups(rows)


def test_keeps_one_row_per_distinct_text(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b"), (None, "b")]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = filter_documents(docs_df, exact_duplicate_groups(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in collect_rows(deduped_df)) == {
        (2, "a"): 1,
        (4, ""): 1,
        (None, "b"): 1,
    }


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_matches_equivalent_sql_on_sample_documents(spark, sample_dir):
    expected = run_plain_sql(sample_dir, EXACT_DUPLICATES)
    assert_same_table(queries.exact_duplicates(spark, sample_dir), expected)
