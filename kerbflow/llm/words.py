"""Vectorized word segmentation and hashing for batches of texts."""

import sys
import unicodedata
from functools import cache

import numpy as np

from kerbflow.llm.batches import lengths_to_offsets

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


class WordSpans:
    """The maximal runs of characters whose Unicode category begins with one of ``categories``.

    The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``. ``starts`` and ``ends``
    index into ``characters``, the concatenated code points of all texts.
    """

    def __init__(self, texts: list[str], categories: str):
        joined = "".join(f"{text} " for text in texts)
        self.characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_word_char = _members(categories).take(self.characters)
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self._sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(self.characters * _powers(_BASE, len(joined)), out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(joined))[self.starts]

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word or its first ``max_length`` characters."""
        ends = (
            np.minimum(self.ends, self.starts + max_length) if max_length else self.ends
        )
        raw_hashes = (self._sums[ends] - self._sums[self.starts]) * self._shifts
        return mix64(raw_hashes + np.uint64(max_length or 0))


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point."""
    names = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(names.encode(), "S2")


@cache
def _members(categories: str) -> np.ndarray:
    return np.isin(
        unicode_categories().astype("S1"), [name.encode() for name in categories]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
