"""Tokenize documents and split the token ids into segments that fit a training context window.

Ids are stored as binary values of little-endian unsigned 32-bit integers, the format that training
code memory-maps.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rowsieve.llm.documents import select_texts
from rowsieve.llm.tasks import CHUNK_BYTES, map_chunks
from rowsieve.sources.filesystem import Location

ID_BYTES = 4

# Memory budget per Python worker for caching the token ids of previously seen words.
MAX_CACHE_BYTES = 64 * 1024 * 1024

_WORDWISE_CHUNK_BYTES = 6 * CHUNK_BYTES
_TEXTS_PER_CALL = 2_000
_TOKEN_WINDOWS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder`` (default: the local ``$TOKENIZER_DIR``)."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder}/{name}"


def tokenize_into_windows(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split after every ``window`` tokens.

    Returns one row per segment with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens`` and ``ids``. A null or empty text produces only ``eos_id``. All rows
    are tokenized, including duplicates and rows with a null id. Other columns are ignored.

    Args:
        docs: Documents to tokenize.
        tokenizer_path: Path to a ``tokenizers`` file, which is broadcast to the executors.
        eos_id: Token id that marks the end of a document.
        window: Maximum number of tokens per segment.
        by_word: Tokenize each distinct word once, which is several times faster. The ids are the
            same only for tokenizers that discard whitespace and encode words independently.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_text()
    )

    def tokenize_chunk(doc_ids: pa.Array, texts: pa.Array) -> list[tuple]:
        encoder = _encoder(tokenizer_json.value)
        ids, offsets = (
            encoder.encode_by_word(texts) if by_word else encoder.encode(texts)
        )
        eos = np.array([eos_id], "<u4")
        segments = []
        for doc_id, doc_start, doc_stop in zip(
            doc_ids.to_pylist(), offsets, offsets[1:]
        ):
            tokens = np.concatenate([ids[doc_start:doc_stop], eos], dtype="<u4")
            for start in range(0, len(tokens), window):
                segment = tokens[start : start + window]
                segments.append(
                    (doc_id, start, len(segment), len(tokens), segment.tobytes())
                )
        return list(zip(*segments))

    chunk_bytes = _WORDWISE_CHUNK_BYTES if by_word else CHUNK_BYTES
    return map_chunks(
        select_texts(docs), tokenize_chunk, _TOKEN_WINDOWS_SCHEMA, chunk_bytes
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and the offsets that delimit each text."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encoded = self._ids_of(
                texts[start : start + _TEXTS_PER_CALL].to_numpy(False)
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.cumsum(lengths)

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.take(word_lists.offsets).to_numpy()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        cached = self._memo.filter(pc.is_in(self._memo["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        ids, offsets = self.encode(misses)
        encoded = pa.table(
            [misses, pa.ListArray.from_arrays(offsets, ids)], schema=cached.schema
        )
        if self._memo.nbytes < MAX_CACHE_BYTES:
            self._memo = pa.concat_tables([self._memo, encoded])
        lookup = pa.concat_tables([cached, encoded])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _ids_of(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return _Encoder(definition)
