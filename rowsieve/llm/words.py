"""Vectorized tokenization of a batch of texts into a flat array of 64-bit word hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

NO_WORD = 0

_NOT_SPACE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"

# Fibonacci hashing constant (2**64 / golden ratio): odd, with well-distributed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Parallel arrays of each word's hash, row index and position in its text, in input order."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    words_per_row: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace without normalizing."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric words, ignoring case and punctuation."""
        cleaned = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
        # Sharp s uppercases to "SS", so fold it to "ss" for case-insensitive matching.
        return cls._split(
            pc.replace_substring(pc.utf8_lower(cleaned), "ß", "ss"), _ALPHANUMERIC
        )

    def starts_run(self, n_words: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram of ``n_words`` within their text."""
        return self.positions + n_words <= self.words_per_row[self.rows]

    def seeds(self, offsets: Sequence[int]) -> np.ndarray:
        """Return a combined hash of the words at ``offsets`` from each word.

        Seeds that extend past the end of their text are invalid; see ``starts_run``.
        """
        n_words = len(self.hashes)
        padded = np.pad(self.hashes, (0, max(offsets)))
        salt = np.full(
            n_words, xxh3_64_intdigest(str(list(offsets)).encode()), np.uint64
        )
        return combine_hashes(
            [salt, *(padded[offset : offset + n_words] for offset in offsets)]
        )

    def near(self, indices: np.ndarray, offset: int) -> np.ndarray:
        """Return the hash at ``offset`` from each word index, or ``NO_WORD`` outside its text."""
        positions = self.positions[indices] + offset
        in_bounds = (positions >= 0) & (
            positions < self.words_per_row[self.rows[indices]]
        )
        return np.where(
            in_bounds, self.hashes.take(indices + offset, mode="clip"), NO_WORD
        )

    @classmethod
    def _split(cls, texts: pa.Array, is_word_byte: np.ndarray) -> Words:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Separate texts with spaces, and pad the end so 8-byte reads stay in bounds.
        data = b" ".join([b"", *encoded, b" " * 8])
        in_word = is_word_byte.take(np.frombuffer(data, np.uint8))
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, stops = edges[::2], edges[1::2]

        row_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        words_per_row = np.diff(row_offsets)
        rows = np.repeat(np.arange(len(encoded)), words_per_row)
        positions = np.arange(len(starts)) - row_offsets[rows]
        return cls(
            _hash_spans(data, starts, stops - starts), rows, positions, words_per_row
        )


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length columns of 64-bit values into one hash per row."""
    columns = iter(columns)
    hashes = next(columns).view(np.uint64).copy()
    for column in columns:
        hashes *= _MULTIPLIER
        hashes += column.view(np.uint64)
    return _mix_bits(hashes)


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = sizes.astype(np.uint64) * _MULTIPLIER
    pending = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _mix_bits(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix in place, so each output bit depends on all input bits."""
    for _ in range(2):
        values *= _MULTIPLIER
        values ^= values >> np.uint64(32)
    return values
