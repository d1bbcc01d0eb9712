"""Batch tokenization with a cache that avoids re-encoding repeated words.

Byte-pair encoding never merges across pre-tokenizer boundaries, so a text can be split at those
boundaries and encoded by concatenating the ids of its pre-tokens. Most pre-tokens are cache hits.
Tokenizers with an unrecognized configuration fall back to encoding whole texts.
"""

import json
import os
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbflow.llm.batches import get_or_build_cached, lengths_to_offsets
from kerbflow.llm.memo import (
    MemoCache,
    get_bytes_and_offsets,
    stable_partition_positions,
)

ID_TYPE = np.dtype("<u4")
TOKENIZE_BYTES = 2**21

_PIECES_PER_CALL = 256
# A space followed by Latin letters: exactly one word in both tokenizer families below.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_START_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {**_BYTE_LEVEL_CONFIG, "use_regex": True},
    "end_of_word_suffix": None,
}
_WORD_END_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_END_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL_CONFIG, "use_regex": False},
        ],
    },
    "end_of_word_suffix": "</w>",
}


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and its end-of-document token id."""

    definition: bytes
    end_id: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes(), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count, including ``end_id``.

        Null texts are treated as empty. Special-token strings in a text are encoded as plain text.
        """
        encoder = get_or_build_cached(
            self.definition, lambda: _CachingEncoder(self.definition)
        )
        token_ids, offsets = encoder.encode(texts.fill_null(""))
        return np.insert(token_ids, offsets[1:], self.end_id), np.diff(offsets) + 1


def ids_to_binary_array(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``token_ids`` by ``lengths`` into binary values encoded as little-endian uint32."""
    offsets = pa.array(lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(token_ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _CachingEncoder:
    """A tokenizer wrapper with a bounded cache of encoded pre-tokens."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _can_cut(json.loads(definition))
        token_ids = range(self._tokenizer.get_vocab_size())
        tokens = [self._tokenizer.id_to_token(token_id) or "" for token_id in token_ids]
        self._starts_word = np.array([token.startswith("Ġ") for token in tokens])
        self._ends_word = np.array([token.endswith("</w>") for token in tokens])
        self._remembered = MemoCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus the end offset."""
        if self._can_cut:
            pre_tokens, text_boundaries = _pre_tokenize(texts)
            encoded = self._remembered(pre_tokens)
        else:
            text_boundaries = slice(None)
            encoded = pa.array(self._encode_each(texts.to_pylist()), pa.binary())
        data, offsets = get_bytes_and_offsets(encoded)
        return (
            data.view(ID_TYPE),
            offsets[text_boundaries].astype(np.int64) // ID_TYPE.itemsize,
        )

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(pre_tokens, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        strings = pre_tokens.to_numpy(zero_copy_only=False)
        encoded = []
        for mask, encode_fn in (~is_word, self._encode_each), (
            is_word,
            self._encode_words,
        ):
            pending = strings[mask].tolist()
            for start in range(0, len(pending), _PIECES_PER_CALL):
                encoded += encode_fn(pending[start : start + _PIECES_PER_CALL])
        return pa.array(encoded, pa.binary()).take(stable_partition_positions(is_word))

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode plain words as one string, which halves the cost, then split the ids by word."""
        [data] = self._encode_each(["".join(words)])
        token_ids = np.frombuffer(data, ID_TYPE)
        is_boundary = np.append(self._starts_word[token_ids], True) | np.append(
            True, self._ends_word[token_ids]
        )
        offsets = np.flatnonzero(is_boundary) * ID_TYPE.itemsize
        return [data[start:end] for start, end in pairwise(offsets.tolist())]


def _can_cut(definition: dict) -> bool:
    """Return whether `_pre_tokenize` is known to respect this tokenizer's boundaries."""
    model = definition["model"]
    config = {
        "normalizer": definition["normalizer"],
        "pre_tokenizer": definition["pre_tokenizer"],
        "end_of_word_suffix": model.get("end_of_word_suffix") or None,
    }
    is_standard_bpe = (
        model["type"] == "BPE"
        and not model.get("dropout")
        and all(token["special"] for token in definition["added_tokens"])
    )
    return is_standard_bpe and config in (_WORD_START_CONFIG, _WORD_END_CONFIG)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens and the index of each text's first one, followed by the total count.

    Texts are split between a visible character and a space or line feed, between a letter and ASCII
    punctuation, and after a line feed that lies between a visible character and a letter.
    """
    data, text_offsets = get_bytes_and_offsets(texts.cast(pa.string()))
    ends_visible, ends_letter = _build_char_ending_tables()
    padded = np.pad(data, 2)
    candidates = np.flatnonzero(data < ord("0"))
    current_byte = data[candidates]
    next_byte = padded[candidates + 3]
    prev_bytes = padded[candidates].astype(np.uint16) << 8 | padded[candidates + 1]
    is_whitespace_split = (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    ) & ends_visible[prev_bytes]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = is_whitespace_split | (
        (current_byte > ord(" ")) & ends_letter[prev_bytes]
    )
    is_split[
        candidates[
            is_whitespace_split & (current_byte == ord("\n")) & ends_letter[next_byte]
        ]
        + 1
    ] = True
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split).astype(np.int32)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.string(), len(split_offsets) - 1, buffers
    ), split_offsets.searchsorted(text_offsets)


@cache
def _build_char_ending_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of UTF-8 byte pairs known to end a visible character or Latin letter."""
    ends_visible = np.ones((256, 256), bool)
    ends_letter = np.zeros((256, 256), bool)
    for character in map(chr, range(0x3001)):
        suffix = (slice(None), *character.encode())[-2:]
        if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
            ends_visible[suffix] = False
        elif character.isalpha() and character <= "ÿ":
            ends_letter[suffix] = True
    return ends_visible.ravel(), ends_letter.ravel()
