"""Sequence packing is complete, contiguous, deterministic and close to sequential best-fit."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbflow.llm import packing, queries
from kerbflow.llm.grouping import with_running_total
from kerbflow.llm.packing import pack_best_fit, build_packed_sequences
from kerbflow.session import setting
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.llm.test_tokens import (
    WORD_BPE,
    serialize_token_ids,
    reference_token_ids,
    vocabulary,
)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def reference_chunks(doc_id, text, capacity=4096):
    ids = reference_token_ids(text, WORD_BPE, 1)
    starts = enumerate(range(0, len(ids), capacity))
    return [
        (doc_id, index, start, ids[start : start + capacity]) for index, start in starts
    ]


def assert_valid_packing(packed_df, documents):
    """Assert that ``packed_df`` tightly packs exactly the chunks of the (id, text) ``documents``."""
    rows = packed_df.collect()
    assert Counter(
        (r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows
    ) == Counter(
        (*chunk_key, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for row in documents
        for *chunk_key, ids in reference_chunks(*row)
    )
    baseline_count = sequential_best_fit([row.length for row in rows], 4096)
    assert count_sequences(rows, 4096) <= 1.01 * baseline_count + 1


def pieces(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")


def test_assigns_each_chunk_to_best_fitting_sequence(spark):
    packed_df = pack_best_fit(pieces(spark, [8, 7, 6, 4, 3, 2]), capacity=10)
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list("length"))
    )
    assert sorted(lengths for _, lengths in collect_rows(sequences_df)) == [
        [2, 8],
        [3, 7],
        [4, 6],
    ]


@pytest.mark.parametrize(("low", "high"), [(1, 1), (34, 34), (1, 100), (20, 50)])
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, low, high):
    lengths = random.Random(1).choices(range(low, high + 1), k=2000)
    rows = pack_best_fit(pieces(spark, lengths), capacity=100).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 100) <= 1.02 * sequential_best_fit(lengths, 100)


def test_single_short_chunk_does_not_explode_intermediate_rows(spark, monkeypatch):
    row_counts = []

    def running_total_spy(df, *args):
        row_counts.append(df.count())
        return with_running_total(df, *args)

    monkeypatch.setattr(packing, "with_running_total", running_total_spy)
    assert (
        count_sequences(
            pack_best_fit(pieces(spark, [2100] * 500 + [1])).collect(), 4096
        )
        == 500
    )
    assert max(row_counts) <= 1001


def test_packing_is_independent_of_partitioning_and_conflicting_columns(spark):
    chunks_df = pieces(spark, [5, 5, 5, 3, 3, 2, 2, 2, 9, 1])
    columns = ["doc_id", "sequence_id", "offset"]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = collect_rows(
            pack_best_fit(add_conflicting_columns(chunks_df).repartition(5), 10).select(
                columns
            )
        )
    assert sorted(actual) == sorted(
        collect_rows(pack_best_fit(chunks_df.coalesce(1), 10).select(columns))
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(pieces(spark, [3, length]), capacity=10)


def test_sequences_preserve_token_ids_of_edge_case_and_duplicate_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 20_000), "a " * 63, "a " * 64])
    ]
    rows += [(3, "one"), (None, "x")]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))

    sequences = build_packed_sequences(
        docs_df, vocabulary(WORD_BPE, 1), capacity=64
    ).collect()

    assert all(
        len(row.ids) == 4 * sum(p.length for p in row.pieces) <= 4 * 64
        for row in sequences
    )
    assert Counter(
        (p.doc_id, p.piece, bytes(row.ids[4 * p.offset : 4 * (p.offset + p.length)]))
        for row in sequences
        for p in row.pieces
    ) == Counter(
        (doc_id, index, serialize_token_ids(ids))
        for row in rows
        for doc_id, index, _, ids in reference_chunks(*row, 64)
    )


def test_empty_input_produces_no_sequences(spark):
    assert queries.pack_documents(make_documents_df(spark, [])).isEmpty()


def test_sample_documents_produce_valid_packing(spark, small_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_valid_packing(queries.packed_pieces(spark, small_dir), documents)
