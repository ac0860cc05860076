"""A Bloom filter built in Spark from a column of hashes and queried with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 32 MB. Overfilling raises the false positive rate but causes no false negatives.
MAX_BITS = 1 << 28

_BITS_PER_HASH = 128
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of uniformly distributed 64-bit hashes that allows false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str, n_rows: int) -> BloomFilter:
        """Build a filter from a hash column. Only the bit array is collected to the driver."""
        n_bits = min(MAX_BITS, _BITS_PER_HASH << n_rows.bit_length())
        bit_positions = [
            F.shiftright(column, shift).bitwiseAND(n_bits - 1) for shift in _SHIFTS
        ]
        nonzero_words = (
            rows.select(F.explode(F.array(*bit_positions)).alias("place"))
            .groupBy(F.expr("int(place DIV 64) AS word_no"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64))) AS word"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, "<i8")
        words[nonzero_words["word_no"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words.view(np.uint8))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each signed hash for membership. False means it is definitely not in the set."""
        candidate_indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_positions = hashes[candidate_indices] >> shift & 8 * len(self.bits) - 1
            candidate_indices = candidate_indices[
                self.bits[bit_positions >> 3] >> (bit_positions & 7) & 1 == 1
            ]
        match_mask = np.zeros(len(hashes), bool)
        match_mask[candidate_indices] = True
        return match_mask
