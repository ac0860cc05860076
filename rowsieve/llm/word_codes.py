"""Dictionary encoding for word hashes that are shuffled repeatedly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.tasks import map_chunks
from rowsieve.llm.words import Words

CODE_BYTES = 2
WORD_BYTES = 4
FITTED_BYTES = 16 * 1024 * 1024

_CODEBOOK_SIZE = 1 << 8 * CODE_BYTES
_RARE_WORD_CODE = 0


@dataclass(frozen=True)
class WordCodebook:
    """Maps each 16-bit code to the most frequent word hash with those low 16 bits.

    Other words are flagged as rare and stored as full 32-bit hashes, so the encoding is lossless.
    The choice of common words affects only the encoded size.
    """

    common: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, n_bytes: int) -> WordCodebook:
        """Fit on a sample of about ``FITTED_BYTES``; ``n_bytes`` is the total size of ``text``."""
        sample_df = texts.select("text").sample(
            FITTED_BYTES / max(n_bytes, FITTED_BYTES), seed=0
        )
        top_words = (
            map_chunks(sample_df, _count_words, "word long, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
            .groupBy((F.col("word") % _CODEBOOK_SIZE).alias("code"))
            .agg(F.max_by("word", "n").alias("word"))
            .toArrow()
        )
        common = np.zeros(_CODEBOOK_SIZE, np.uint32)
        common[top_words["code"].to_numpy()] = top_words["word"].to_numpy()
        return cls(common)

    def encode(
        self, words: np.ndarray, spans: np.ndarray
    ) -> tuple[list[bytes], list[bytes]]:
        """Encode 32-bit ``words``, returning codes and rare words per ``(start, stop)`` span."""
        codes = words.astype(np.uint16)
        codes[self.common.take(codes) != words] = _RARE_WORD_CODE
        rare_idx = np.flatnonzero(codes == _RARE_WORD_CODE)
        return _slice_bytes(codes, spans), _slice_bytes(
            words[rare_idx], rare_idx.searchsorted(spans)
        )

    def decode(self, codes: bytes, rare_words: bytes) -> np.ndarray:
        """Decode the word hashes of one span or several concatenated spans."""
        code_array = np.frombuffer(codes, np.uint16)
        words = self.common.take(code_array)
        words[code_array == _RARE_WORD_CODE] = np.frombuffer(rare_words, np.uint32)
        return words


def _count_words(texts: pa.Array) -> tuple:
    words, counts = np.unique(
        Words.as_written(texts).hashes.astype(np.uint32), return_counts=True
    )
    return words.astype(np.int64), counts


def _slice_bytes(values: np.ndarray, spans: np.ndarray) -> list[bytes]:
    data = values.tobytes()
    return [data[start:stop] for start, stop in (spans * values.itemsize).tolist()]
