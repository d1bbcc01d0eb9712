"""Static range asymmetric numeral system (rANS) coding (Duda, 2013), interleaved (Giesen, 2014).

Symbols are assigned round-robin to a block's `LANES` coders, which share a stream of 32-bit words.
Blocks share only the frequency table, so each can be decoded independently.
The implementation is vectorized: each step advances every lane of every block at once.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbflow.llm.batches import lengths_to_offsets

LANES = 64
BLOCK_SYMBOLS = 2**16

# Between symbols, a coder's state lies in [2**32, 2**64).
_STATE_LOWER_BOUND = 2**32
_WORD, _STATE = np.dtype("<u4"), np.dtype("<u8")


class CorruptBlockError(ValueError):
    """Raised when stored data fails checksum validation."""


class Block(NamedTuple):
    checkpoint: bytes  # initial decoder state of each lane
    words: bytes
    crc32: int  # checksum of the decoded symbols as little-endian uint32


@dataclass(frozen=True)
class FrequencyTable:
    """Observed symbols in ascending order, with positive frequencies that sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(values)
        symbols = np.flatnonzero(counts)
        total = 2 ** (len(symbols).bit_length() + 5)
        frequencies = 1 + counts[symbols] * (total - len(symbols)) // len(values)
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(symbols.astype(_WORD), frequencies.astype(_WORD))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(*np.frombuffer(zlib.decompress(data), _WORD).reshape(2, -1))

    def to_bytes(self) -> bytes:
        return zlib.compress(
            self.symbols.tobytes() + self.frequencies.tobytes(), level=1
        )

    @property
    def bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's cumulative frequency (first slot) and frequency (slot count)."""
        return lengths_to_offsets(self.frequencies)[:-1].astype(
            _STATE
        ), self.frequencies.astype(_STATE)


def choose_block_length(num_symbols: int, max_length: int = BLOCK_SYMBOLS) -> int:
    """Return the multiple of `LANES` that minimizes the block count, then the padding."""
    num_blocks = -(-num_symbols // max_length)
    return -(-num_symbols // (num_blocks * LANES)) * LANES


def encode(values: np.ndarray, table: FrequencyTable, block_length: int) -> list[Block]:
    """Encode blocks of ``block_length`` symbols, padding the last with the most frequent symbol."""
    pad_symbol = table.symbols[table.frequencies.argmax()]
    padded = np.pad(
        values.astype(_WORD, copy=False), (0, -len(values) % block_length), "constant"
    )
    padded[len(values) :] = pad_symbol
    interleaved = padded.reshape(-1, block_length // LANES, LANES)
    cum_freqs, freqs = np.zeros((2, int(table.symbols[-1]) + 1), _STATE)
    cum_freqs[table.symbols], freqs[table.symbols] = table.ranges()
    scale_bits = table.bits

    states = np.full((len(interleaved), LANES), _STATE_LOWER_BOUND, _STATE)
    words = np.empty(interleaved.shape, _WORD)
    emitted = np.empty(interleaved.shape, bool)
    for step in reversed(range(interleaved.shape[1])):
        symbols = interleaved[:, step].astype(np.intp)
        freq = freqs.take(symbols)
        words[:, step] = states
        emitted[:, step] = needs_renorm = (states >> (64 - scale_bits)) >= freq
        quotient, remainder = np.divmod(states >> (needs_renorm * np.uint64(32)), freq)
        states = (quotient << scale_bits) + remainder + cum_freqs.take(symbols)
    return [
        Block(
            states[i].tobytes(),
            words[i][emitted[i]].tobytes(),
            zlib.crc32(interleaved[i]),
        )
        for i in range(len(interleaved))
    ]


def decode(
    blocks: Sequence[Block], table: FrequencyTable, block_length: int
) -> np.ndarray:
    """Decode blocks sharing a table into one array. Raises `CorruptBlockError` on a bad CRC."""
    cum_freqs, freqs = table.ranges()
    slot_to_entry = np.repeat(np.arange(len(freqs), dtype=np.int32), table.frequencies)
    scale_bits = table.bits
    states = np.frombuffer(b"".join(block.checkpoint for block in blocks), _STATE)
    words = np.frombuffer(b"".join(block.words for block in blocks) + bytes(4), _WORD)
    cursors = lengths_to_offsets(
        [len(block.words) // _WORD.itemsize for block in blocks]
    )[:-1]

    decoded = np.empty((len(blocks), block_length // LANES, LANES), _WORD)
    for step in range(decoded.shape[1]):
        slots = states & (2**scale_bits - 1)
        entries = slot_to_entry.take(slots.view(np.int64)).astype(np.intp)
        decoded[:, step] = table.symbols.take(entries).reshape(-1, LANES)
        states = (
            freqs.take(entries) * (states >> scale_bits)
            + slots
            - cum_freqs.take(entries)
        )
        # Renormalize: lanes below the lower bound read their block's next words, in lane order.
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        words_read = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
        cursors += words_read
        positions = np.repeat(cursors - words_read.cumsum(), words_read) + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
            positions, mode="clip"
        )
    for block_index, (block, symbols) in enumerate(zip(blocks, decoded)):
        if zlib.crc32(symbols) != block.crc32:
            raise CorruptBlockError(f"block {block_index} fails its checksum")
    return decoded.ravel()
