"""A compressed store of token ids, entropy-coded by `kerbflow.llm.rans`.

The store is a directory of Parquet files used as containers, so Spark commits them on any file
system and task retries leave no partial output. A row is a *frame* of consecutive whole documents:

    shard, offset     the writer's partition id and the frame's token offset within that shard;
                      in this order, documents are sorted by ascending id
    first_id, last_id the frame's doc_id range, used for data skipping on read
    n_tokens          the number of tokens in the frame
    doc_ids, lengths  the id and token count of each document
    frequencies       the frequency table shared by all blocks, computed over the whole frame
    block_length      the number of tokens per block
    blocks            each block's coder checkpoint, code words and checksum
    header_crc32      a checksum of the offset, document ids, sizes and frequencies
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbflow.llm import rans
from kerbflow.llm.batches import Batches, map_batches, lengths_to_offsets, iter_slices
from kerbflow.llm.tokenizing import TOKENIZE_BYTES, Vocabulary, ids_to_binary_array

FRAME_TOKENS = 2**21

_BLOCK_TYPE = pa.struct(
    [("checkpoint", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())]
)
_FRAMES_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("offset", pa.int64()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("frequencies", pa.binary()),
        ("block_length", pa.int32()),
        ("blocks", pa.list_(_BLOCK_TYPE)),
        ("header_crc32", pa.int64()),
    ]
)
_DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)
# Frames are large and already compressed. By default, Parquet would buffer a hundred of them.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    frame_tokens: int = FRAME_TOKENS,
    block_tokens: int = rans.BLOCK_SYMBOLS,
) -> None:
    """Tokenize each text in full and write the token ids to a new ``path``, sorted by ``doc_id``.

    A null or empty text is stored as just the end-of-document token. Null ``doc_id`` values sort
    first. Rows that share a ``doc_id`` are all stored, ordered deterministically by text hash.
    """

    def encode_partition(batches: Batches) -> Batches:
        shard, offset = TaskContext.get().partitionId(), 0
        for frame in _iter_tokenized_frames(batches, vocabulary, frame_tokens):
            row = {
                "shard": shard,
                "offset": offset,
                **_encode_frame(*frame, block_tokens),
            }
            row["header_crc32"] = _header_checksum(row)
            yield pa.RecordBatch.from_pylist([row], _FRAMES_SCHEMA)
            offset += row["n_tokens"]

    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_documents = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_documents, encode_partition, _FRAMES_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_tokens(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values. If ``doc_id_range`` (inclusive) is given, only the
    blocks containing those documents are decoded. A corrupt frame fails the job.
    """
    frames = spark.read.schema(from_arrow_schema(_FRAMES_SCHEMA)).parquet(path)
    # One row per write task, so this is small enough for a global window and a broadcast.
    shard_totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    frames_with_offsets = frames.join(
        F.broadcast(shard_totals.select("shard", shard_offset.alias("before"))), "shard"
    )
    if doc_id_range:
        min_id, max_id = doc_id_range
        frames_with_offsets = frames_with_offsets.where(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield from _decode_frame(
                    batch.slice(row, 1).to_pylist()[0], doc_id_range
                )

    return map_batches(frames_with_offsets, decode_partition, _DOCUMENTS_SCHEMA)


def _iter_tokenized_frames(
    batches: Batches, vocabulary: Vocabulary, frame_tokens: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Yield each frame's ``doc_ids``, ``lengths`` and token ids, flushing at ``frame_tokens``."""
    doc_ids, lengths, token_chunks = [], [], []
    for batch in batches:
        for row_slice in iter_slices(batch["text"], min(TOKENIZE_BYTES, frame_tokens)):
            token_ids, token_counts = vocabulary.encode(batch["text"][row_slice])
            doc_ids += batch["doc_id"][row_slice].to_pylist()
            lengths += token_counts.tolist()
            token_chunks.append(token_ids)
            if sum(map(len, token_chunks)) >= frame_tokens:
                yield doc_ids, lengths, np.concatenate(token_chunks)
                doc_ids, lengths, token_chunks = [], [], []
    if token_chunks:
        yield doc_ids, lengths, np.concatenate(token_chunks)


def _encode_frame(
    doc_ids: list, lengths: list, token_ids: np.ndarray, block_tokens: int
) -> dict:
    table = rans.FrequencyTable.of(token_ids)
    block_length = rans.choose_block_length(len(token_ids), block_tokens)
    return {
        "first_id": next((doc_id for doc_id in doc_ids if doc_id is not None), None),
        "last_id": doc_ids[-1],
        "n_tokens": len(token_ids),
        "doc_ids": doc_ids,
        "lengths": lengths,
        "frequencies": table.to_bytes(),
        "block_length": block_length,
        "blocks": [
            block._asdict() for block in rans.encode(token_ids, table, block_length)
        ],
    }


def _decode_frame(frame: dict, doc_id_range: tuple[int, int] | None) -> Batches:
    if _header_checksum(frame) != frame["header_crc32"]:
        raise rans.CorruptBlockError(
            f"frame {frame['shard']}/{frame['offset']} fails its checksum"
        )
    doc_ids = frame["doc_ids"]
    lengths = frame["lengths"]
    block_length = frame["block_length"]
    matching_rows = [
        row
        for row, doc_id in enumerate(doc_ids)
        if not doc_id_range
        or (doc_id is not None and doc_id_range[0] <= doc_id <= doc_id_range[1])
    ]
    if not matching_rows:
        return
    row_slice = slice(matching_rows[0], matching_rows[-1] + 1)
    offsets = lengths_to_offsets(lengths)
    start = offsets[row_slice.start]
    end = offsets[row_slice.stop]
    blocks = [
        rans.Block(**block)
        for block in frame["blocks"][start // block_length : -(-end // block_length)]
    ]
    decoded = rans.decode(
        blocks, rans.FrequencyTable.from_bytes(frame["frequencies"]), block_length
    )
    token_ids = ids_to_binary_array(
        decoded[start % block_length :][: end - start], lengths[row_slice]
    )
    starts = frame["before"] + frame["offset"] + offsets[row_slice]
    yield pa.record_batch(
        [doc_ids[row_slice], starts, lengths[row_slice], token_ids],
        schema=_DOCUMENTS_SCHEMA,
    )


def _header_checksum(frame: dict) -> int:
    sizes = [frame[name] for name in ("offset", "n_tokens", "block_length")]
    header = ",".join(map(str, [*frame["doc_ids"], *frame["lengths"], *sizes]))
    return zlib.crc32(frame["frequencies"], zlib.crc32(header.encode()))
