"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Fingerprints are bucketed by a family of bit masks. For any pair within the maximum Hamming
distance, at least one mask clears all the differing bits, so there are no false negatives.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import Batches, map_batches, with_text_scores
from kerbflow.llm.components import find_connected_components
from kerbflow.llm.grouping import look_up
from kerbflow.sources.scratch import materialize, release

HASH_SEED = 42

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
_FINGERPRINT_SCHEMA = pa.schema([("fingerprint", pa.int64())])
_EDGES_SCHEMA = pa.schema([("high", pa.int64()), ("low", pa.int64())])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A component's
    id is its smallest non-null ``doc_id``. Null and blank texts have fingerprint zero and are
    matched normally. Duplicate rows share a component. ``max_bucket_size`` affects only
    performance; see `find_near_duplicate_edges`.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    # Collapse identical fingerprints into a single node, however many there are.
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id"), F.count("*"))
    nodes = materialize(nodes.toDF("fingerprint", "first_id", "rows"))
    roots = find_connected_components(
        find_near_duplicate_edges(nodes, max_distance, max_bucket_size)
    ).toDF("fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        joined = look_up(df, roots, ["fingerprint"])
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))

    groups = with_root(nodes).groupBy("root").agg(F.min("first_id"), F.sum("rows"))
    # Most documents are singletons that use their own id, so omit them from the lookup table.
    component_ids = materialize(
        groups.toDF("root", "first_id", "rows").filter("rows > 1").drop("rows")
    )
    release(nodes)
    return look_up(with_root(fingerprints), component_ids, ["root"]).select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise strict majority of the shingle hashes.

    Only A-Z are lowercased, and words are split only on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batch(texts: list[str]) -> list:
        return [[_compute_simhash(text, shingle_words) for text in texts]]

    return with_text_scores(
        documents.select("doc_id", "text"), fingerprint_batch, _FINGERPRINT_SCHEMA
    ).drop("text")


def build_covering_masks(positions: list[int], max_distance: int) -> list[int]:
    """Build masks such that any ``max_distance`` of the bit positions are all zero in some mask.

    Each position gets a non-zero vector over GF(2) with ``max_distance + 1`` coordinates, and the
    mask of vector v keeps the positions whose vectors are not orthogonal to v. No set of
    ``max_distance`` vectors can span the space, so some v is orthogonal to all of them.
    """
    num_vectors = 2 ** (max_distance + 1) - 1
    return [
        sum(
            1 << bit
            for i, bit in enumerate(positions)
            if (v & (i % num_vectors + 1)).bit_count() % 2
        )
        for v in range(1, num_vectors + 1)
    ]


def refine_masks(masks: list[int], max_distance: int) -> list[list[int]]:
    """Expand each mask into a covering family whose masks also set about half of its unset bits."""
    return [
        [
            mask | extra_bits
            for extra_bits in build_covering_masks(
                _unset_bit_positions(mask), max_distance
            )
        ]
        for mask in masks
    ]


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges (``high`` > ``low``) giving the same components as all near-duplicate pairs.

    Buckets larger than ``max_bucket_size`` are split using `refine_masks`. At distance 3 that
    leaves at most 16 bits free, which bounds bucket size regardless of data skew. Each bucket
    emits a spanning forest rather than all matching pairs.
    """
    base_masks = build_covering_masks(list(range(_FINGERPRINT_BITS)), max_distance)
    refined_masks = refine_masks(base_masks, max_distance)
    fingerprint = F.col("fingerprint")
    entries = nodes.select(
        fingerprint,
        F.posexplode(F.expr(_masks_to_sql_array(base_masks))).alias("table", "mask"),
    )
    entries = entries.withColumn("key", fingerprint.bitwiseAND(F.col("mask")))
    oversized_buckets = materialize(
        entries.groupBy("table", "key").count().filter(f"count > {max_bucket_size}")
    )
    refined_masks_col = F.expr(
        f"array({', '.join(map(_masks_to_sql_array, refined_masks))})"
    )[F.col("table")]
    masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        refined_masks_col
    )
    buckets = (
        look_up(entries, oversized_buckets, ["table", "key"])
        .select(fingerprint, "table", F.explode(F.array_distinct(masks)).alias("mask"))
        # Bucket id collisions are harmless: the colliding buckets are searched together.
        .select(
            fingerprint,
            F.xxhash64("table", "mask", fingerprint.bitwiseAND(F.col("mask"))),
        )
        .toDF("fingerprint", "bucket")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )

    def find_partition_edges(batches: Batches) -> Batches:
        for fingerprints, bucket_ids in _iter_complete_buckets(batches):
            yield pa.record_batch(
                _build_spanning_forest(fingerprints, bucket_ids, max_distance),
                schema=_EDGES_SCHEMA,
            )

    return map_batches(buckets, find_partition_edges, _EDGES_SCHEMA)


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _unset_bit_positions(mask: int) -> list[int]:
    return [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]


def _masks_to_sql_array(masks: list[int]) -> str:
    """Format unsigned masks as a SQL array of signed longs."""
    return f"array({', '.join(f'{mask - (mask >> 63 << 64)}L' for mask in masks)})"


def _iter_complete_buckets(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket ids from sorted batches, rebatched so no bucket is split."""
    fingerprints = bucket_ids = np.zeros(0, np.int64)
    for batch in batches:
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        bucket_ids = np.append(bucket_ids, batch["bucket"].to_numpy())
        last_bucket_start = bucket_ids.searchsorted(bucket_ids[-1])
        yield fingerprints[:last_bucket_start], bucket_ids[:last_bucket_start]
        fingerprints = fingerprints[last_bucket_start:]
        bucket_ids = bucket_ids[last_bucket_start:]
    yield fingerprints, bucket_ids


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> list:
    """Link each fingerprint to the smallest in its component, using union-find per bucket."""
    parents = np.arange(len(fingerprints))
    candidates, lag = parents.copy(), 0
    while len(candidates):
        lag += 1
        candidates = candidates[candidates + lag < len(fingerprints)]
        candidates = candidates[bucket_ids[candidates] == bucket_ids[candidates + lag]]
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + lag]
        ).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        while len(matches := matches[parents[matches] != parents[matches + lag]]):
            left_roots = parents[matches]
            right_roots = parents[matches + lag]
            parents[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
    has_edge = fingerprints != fingerprints[parents]
    return [fingerprints[has_edge], fingerprints[parents[has_edge]]]
