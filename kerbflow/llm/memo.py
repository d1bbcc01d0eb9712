"""A bounded, vectorized memoization cache for functions from strings to bytes.

Lookups in a Python dict of a million words are dominated by memory latency. Vectorized lookups
overlap those memory accesses, and the entries take a third of the space.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.words import mix64


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes and zero-based offsets, including the end offset."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, values.offset * 4
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class MemoCache:
    """Cache of up to ``capacity`` results that is cleared when full.

    Hash matches are verified against the stored key, so collisions only affect performance.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int = 2**21):
        self._compute = compute
        self._entry_of_slot = np.zeros(4 * capacity, np.int32)
        self._keys = _StringBuffer(pa.string(), capacity, 16 * capacity)
        self._results = _StringBuffer(pa.binary(), capacity, 24 * capacity)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the result for each key, computing cache misses. Keys must be non-null strings."""
        encoded = keys.dictionary_encode()
        unique_keys = encoded.dictionary
        slots = (_compute_fast_hashes(unique_keys) % len(self._entry_of_slot)).view(
            np.int64
        )
        entries = self._entry_of_slot[slots]
        entries = pa.array(entries, mask=entries >= self._keys.count)
        is_hit = pc.equal(self._keys.values().take(entries), unique_keys).fill_null(
            False
        )
        is_miss = ~is_hit.to_numpy(zero_copy_only=False)
        new_keys = unique_keys.filter(is_miss)
        new_results = self._compute(new_keys)
        cached_results = self._results.values().take(entries.filter(is_hit))
        results = pa.concat_arrays([cached_results, new_results])

        if self._keys.has_room(new_keys) and self._results.has_room(new_results):
            self._entry_of_slot[slots[is_miss]] = self._keys.count + np.arange(
                len(new_keys)
            )
            self._keys.append(new_keys)
            self._results.append(new_results)
        else:
            self._keys.count = self._results.count = 0
        return results.take(
            stable_partition_positions(is_miss)[encoded.indices.to_numpy()]
        )


def stable_partition_positions(mask: np.ndarray) -> np.ndarray:
    """Return each element's index after a stable partition that moves true elements to the end."""
    true_rank = mask.cumsum()
    false_rank = (~mask).cumsum()
    return np.where(mask, (~mask).sum() + true_rank, false_rank) - 1


class _StringBuffer:
    """Fixed-capacity buffer for appending string or binary values."""

    def __init__(self, kind: pa.DataType, max_count: int, max_bytes: int):
        self.count = 0
        self._kind = kind
        self._offsets = np.zeros(max_count + 1, np.int32)
        self._content = np.zeros(max_bytes, np.uint8)

    def values(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(self._kind, self.count, buffers)

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._content) - self._offsets[self.count]
        return (
            self.count + len(values) < len(self._offsets)
            and values.nbytes <= free_bytes
        )

    def append(self, values: pa.Array) -> None:
        content, offsets = get_bytes_and_offsets(values)
        start = self._offsets[self.count]
        self._content[start : start + len(content)] = content
        self._offsets[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(values)


def _compute_fast_hashes(values: pa.Array) -> np.ndarray:
    """Hash each string using its length and its first and last eight bytes."""
    content, offsets = get_bytes_and_offsets(values)
    sliding_windows = np.ndarray(
        len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=1
    )
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    prefix = sliding_windows[starts] << excess_bits
    suffix = sliding_windows[np.maximum(starts, offsets[1:] - 8)] << excess_bits
    return mix64(mix64(prefix + lengths) + suffix)
