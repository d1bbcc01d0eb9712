"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each superstep sorts the pending pieces and the gaps (free space in sequences) together by
descending size, then assigns each piece to the smallest fitting gap not taken by an earlier piece.
This is equivalent to bracket matching, with gaps as opening brackets and pieces as closing ones.
A running total gives the nesting depth, and each piece matches the preceding gap at its depth.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.batches import Batches, map_batches, lengths_to_offsets, iter_slices
from kerbflow.llm.grouping import with_running_total
from kerbflow.llm.tokenizing import TOKENIZE_BYTES, Vocabulary, ids_to_binary_array
from kerbflow.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_PIECES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
# Row types in the superstep state. Gaps sort before pieces of the same length.
_GAP, _WAITING, _PLACED = range(3)


def tokenize_and_split(
    documents_df: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only the end token.
    Duplicate rows each produce their own pieces.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], TOKENIZE_BYTES):
                ids, token_counts = vocabulary.encode(batch["text"][row_slice])
                piece_counts = -(-token_counts // capacity)
                doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(piece_counts)[doc_indices]
                )
                starts = piece_indices * capacity
                lengths = np.minimum(capacity, token_counts[doc_indices] - starts)
                columns = [
                    batch["doc_id"][row_slice].take(doc_indices),
                    piece_indices,
                    starts,
                    lengths,
                ]
                yield pa.record_batch(
                    [*columns, ids_to_binary_array(ids, lengths)], schema=_PIECES_SCHEMA
                )

    return map_batches(
        documents_df.select(F.col("doc_id").cast("long"), "text"),
        tokenize_batches,
        _PIECES_SCHEMA,
    )


def pack_best_fit(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by ``length``, adding a dense zero-based ``sequence_id`` and a contiguous ``offset``.

    Every row is assigned, including duplicates. The other columns break ties on length to keep
    the result deterministic; they are included in every sort, so drop large ones first. Raises
    ValueError if a length is null or not between 1 and ``capacity``.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    null_long = F.lit(None).cast("long")
    state_df = materialize(
        pieces_df.select(
            F.lit(_WAITING).alias("kind"),
            F.col("length").cast("long"),
            F.struct("*").alias("piece"),
            null_long.alias("sequence_id"),
            null_long.alias("offset"),
        )
    )
    state_dfs, num_sequences = [state_df], 0
    while True:
        gap_counts, pending_counts = _counts_by_length(state_df, capacity)
        if not pending_counts.any():
            break
        num_new = _min_additional_sequences(gap_counts, pending_counts)
        new_gaps_df = pieces_df.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).select(F.lit(_GAP), F.lit(capacity), F.lit(None), "id", F.lit(0))
        num_sequences += num_new
        active_df = state_df.filter(F.col("kind") != _PLACED).union(new_gaps_df)
        gap_counts[capacity] += num_new
        state_df = materialize(
            _compact_sequences(
                _assign_pieces_to_gaps(active_df, gap_counts, pending_counts), capacity
            )
        )
        state_dfs.append(state_df)
    placed_df = reduce(DataFrame.union, state_dfs).filter(F.col("kind") == _PLACED)
    return placed_df.select("piece.*", "sequence_id", "offset")


def build_packed_sequences(
    documents_df: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build one row per training sequence: ``sequence_id``, token ``ids`` and ordered ``pieces``."""
    pieces_df = tokenize_and_split(documents_df, vocabulary, capacity)
    pieces_df = materialize(
        pieces_df.withColumn("row", F.monotonically_increasing_id())
    )
    assignments_df = pack_best_fit(pieces_df.drop("ids"), capacity).select(
        "row", "sequence_id", "offset"
    )
    part = F.struct("offset", "doc_id", "piece", "length", "ids")
    return (
        pieces_df.join(assignments_df, "row")
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts")
        )  # At most `capacity` tokens per group.
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _counts_by_length(state_df: DataFrame, capacity: int) -> np.ndarray:
    """Count the gaps and the pending pieces of each length."""
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    active_df = state_df.filter(F.col("kind") != _PLACED)
    for kind, size, count in active_df.groupBy("kind", length).count().collect():
        counts[kind, size] = count
    if counts[_WAITING, 0]:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    return counts


def _suffix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the sum of ``counts[i:]`` for each index ``i``."""
    return np.cumsum(counts[::-1])[::-1]


def _min_additional_sequences(
    gap_counts: np.ndarray, pending_counts: np.ndarray
) -> int:
    """Return a lower bound on the number of new sequences needed, to avoid over-allocating.

    For every length, pieces at least that long must fit in gaps at least that long, by both total
    tokens and piece count. The count bound fits all the longest pieces, guaranteeing progress.
    """
    capacity = len(gap_counts) - 1
    lengths = np.arange(len(gap_counts))
    excess_tokens = _suffix_sums((pending_counts - gap_counts) * lengths)
    gaps_at_least = _suffix_sums(gap_counts)
    pieces_at_least = _suffix_sums(pending_counts)
    count_bounds = (
        -(
            (gaps_at_least[length::length].sum() - pieces_at_least[length])
            // (capacity // length)
        )
        for length in np.flatnonzero(pending_counts)
    )
    return int(max(0, -(-excess_tokens.max() // capacity), *count_bounds))


def _assign_pieces_to_gaps(
    active_df: DataFrame, gap_counts: np.ndarray, pending_counts: np.ndarray
) -> DataFrame:
    """Assign each pending piece the ``sequence_id`` and ``offset`` of its matching gap, if any.

    A gap that fits the longest piece k times is split into k slots, so short pieces can fill it
    in one superstep. This keeps the number of supersteps logarithmic in the capacity. Slots per
    gap are capped at the number needed to give every piece a slot.
    """
    max_length = int(pending_counts.nonzero()[0][-1])
    cumulative_slots = np.cumsum(_suffix_sums(gap_counts)[max_length::max_length])
    max_extra_slots = int(cumulative_slots.searchsorted(pending_counts.sum()))
    is_gap = F.col("kind") == _GAP
    length = F.col("length")
    extra_slots = F.least(
        F.greatest(F.floor(length / max_length) - 1, F.lit(0)), F.lit(max_extra_slots)
    )
    slot_size = F.when(F.col("slot") == 0, length - extra_slots * max_length).otherwise(
        max_length
    )
    slots_df = active_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), extra_slots))
    )
    slots_df = slots_df.withColumn("size", slot_size)
    sort_keys = [-F.col("size"), *map(F.col, ("kind", "sequence_id", "slot", "piece"))]
    num_rows = int(pending_counts.sum() + gap_counts.sum())
    running_totals_df = with_running_total(
        slots_df, sort_keys, F.when(is_gap, 1).otherwise(-1), num_rows
    )
    depth_window = Window.partitionBy(F.col("running") - is_gap.cast("int")).orderBy(
        *sort_keys[:2]
    )
    # A piece preceded by another piece has no available gap, so it inherits nulls and stays pending.
    assignment_cols = {
        column: F.when(is_gap, F.col(column)).otherwise(
            F.lag(column).over(depth_window)
        )
        for column in ("sequence_id", "offset")
    }
    return running_totals_df.withColumns(assignment_cols).filter("slot = 0")


def _compact_sequences(assigned_df: DataFrame, capacity: int) -> DataFrame:
    """Give each sequence's new pieces contiguous offsets and move the remaining gap to the end."""
    is_gap = F.col("kind") == _GAP
    is_unassigned = F.col("sequence_id").isNull()
    # Each unassigned piece gets its own window partition, keyed by its negative running total.
    preceding_window = (
        Window.partitionBy(F.coalesce("sequence_id", "running"))
        .orderBy(F.desc("kind"), F.desc("length"), "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("offset") + F.coalesce(
        F.sum("length").over(preceding_window), F.lit(0)
    )
    return (
        assigned_df.withColumn("offset", offset)
        .select(
            F.when(is_gap | is_unassigned, F.col("kind"))
            .otherwise(_PLACED)
            .alias("kind"),
            F.when(is_gap, capacity - F.col("offset"))
            .otherwise(F.col("length"))
            .alias("length"),
            "piece",
            "sequence_id",
            "offset",
        )
        .filter("length > 0")
    )
