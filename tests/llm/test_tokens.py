"""Test tokenization against the reference tokenizer, and round trips of the entropy-coded store."""

import json
import os
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbflow.llm import queries, rans
from kerbflow.llm.memo import MemoCache
from kerbflow.llm.token_store import read_tokens, write_tokens
from kerbflow.llm.tokenizing import Vocabulary
from kerbflow.session import setting
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,!'-/=7aZsßéÿÉµªΣİ你 ̸́᠎ 　\x85\x1c\x00×",
    *(" the", " Word", "'s", "'ll", "\n\n", "<|endoftext|>", "😀"),
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none()
)


@cache
def plain_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def vocabulary(name=BYTE_BPE, end_id=2):
    return Vocabulary.from_file(name, end_id)


def reference_token_ids(text, name=BYTE_BPE, end_id=2):
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_segmented_encoding_matches_reference_tokenizer(name, texts):
    ids, lengths = vocabulary(name).encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(text, name) for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == sum(expected, [])


def test_unrecognized_pre_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(vocabulary().definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "Hello, world.\nAgain"
    ids, _ = Vocabulary(json.dumps(definition).encode(), 2).encode(pa.array([text]))
    assert (
        ids[:-1].tolist() == Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    )


def test_memo_cache_handles_collisions_and_overflow():
    memo = MemoCache(lambda keys: pc.utf8_upper(keys).cast(pa.binary()), capacity=32)
    for seed in range(40):
        keys = [
            f"same start{word}same ending"
            for word in generate_text(seed, 9, "ab").split()
        ] + [""]
        assert memo(pa.array(keys)).to_pylist() == [
            key.upper().encode() for key in keys
        ]


@pytest.mark.parametrize("count", [1, 63, 64, 65, 5000])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_rans_round_trip(count, symbols):
    values = np.random.default_rng(count).integers(symbols, size=count)
    table = rans.FrequencyTable.of(values)
    block_length = rans.choose_block_length(count, 1024)
    blocks = rans.encode(values, table, block_length)
    table = rans.FrequencyTable.from_bytes(table.to_bytes())
    assert np.array_equal(rans.decode(blocks, table, block_length)[:count], values)


def test_blocks_compress_near_entropy_decode_independently_and_detect_corruption():
    values = np.random.default_rng(0).zipf(1.3, 2**18) % 5000
    table = rans.FrequencyTable.of(values)
    block_length = rans.BLOCK_SYMBOLS
    blocks = rans.encode(values, table, block_length)

    entropy = -np.log2(np.bincount(values)[values] / len(values)).sum()
    assert (
        sum(8 * len(block.checkpoint + block.words) for block in blocks)
        < 1.02 * entropy
    )
    assert np.array_equal(
        rans.decode(blocks[2:3], table, block_length),
        values[2 * block_length : 3 * block_length],
    )
    # Deliberately corrupt the block by zeroing the first four payload bytes.
    corrupt_block = blocks[1]._replace(words=b"\x00" * 4 + blocks[1].words[4:])
    with pytest.raises(rans.CorruptBlockError):
        rans.decode([corrupt_block], table, block_length)


def test_token_store_round_trip_preserves_ids_and_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        "x" * 20_000,
        *(generate_text(n, 200) for n in range(40)),
    ]
    rows = [(None, "first"), (-9, "twice"), (-9, "twice"), *enumerate(texts)]
    path = str(tmp_path / "tokens")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_tokens(
            add_conflicting_columns(make_documents_df(spark, rows)),
            path,
            vocabulary(),
            1000,
            256,
        )

    ids_per_doc = [reference_token_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), serialize_token_ids(ids))
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert collect_rows(read_tokens(spark, path).orderBy("start")) == expected
    assert (
        collect_rows(read_tokens(spark, path, (9, 20)).orderBy("start"))
        == expected[12:24]
    )


def test_corrupt_frame_index_fails_checksum(spark, tmp_path):
    valid_path = str(tmp_path / "sound")
    corrupt_path = str(tmp_path / "damaged")
    write_tokens(
        make_documents_df(spark, [(1, "a b c"), (2, "d")]), valid_path, vocabulary()
    )
    # Deliberately corrupt the index by incrementing every document length.
    corrupt_lengths = F.transform("lengths", lambda length: length + 1)
    spark.read.parquet(valid_path).withColumn("lengths", corrupt_lengths).write.parquet(
        corrupt_path
    )
    with pytest.raises(PythonException, match="fails its checksum"):
        read_tokens(spark, corrupt_path).collect()


def test_reads_empty_token_store(spark, tmp_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path / "tokens"), vocabulary())
    assert read_tokens(spark, str(tmp_path / "tokens")).isEmpty()


def test_sample_document_digests_match_reference(spark, small_dir):
    rows = sorted(
        (r["doc_id"], reference_token_ids(r["text"]))
        for r in read_table_rows(small_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    assert sorted(collect_rows(queries.stored_token_digests(spark, small_dir))) == [
        (doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for (doc_id, ids), start in zip(rows, starts)
    ]
