"""Near-duplicate detection with SimHash, using a grid join on per-segment bit counts.

Each fingerprint maps to a grid point whose coordinates are the bit counts of its segments. Flipping
one bit moves the point by one step, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. A range join on the grid thus misses no pairs.

Edge cases: null, empty and blank texts have fingerprint zero and are matched like any other. Texts
are not truncated. A row with a null ``doc_id`` matches nothing and has a null component. Rows that
share an id are treated as copies of one document. Other columns are ignored.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowsieve.functions.columns import sql_array
from rowsieve.llm.components import label_components
from rowsieve.llm.documents import join_decisions, select_texts, exclude_documents
from rowsieve.llm.tasks import map_chunks
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import checkpoint

HASH_SEED = 42
N_BITS = 64

# Maximum number of shingles whose bits can be summed without overflowing uint16.
_SHINGLES_PER_BLOCK = 65_535


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the signed 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Shingles
    are built by lowercasing A-Z and splitting on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    hash_chunk = partial(_fingerprint_chunk, shingle_words)
    return map_chunks(select_texts(docs), hash_chunk, "doc_id long, fingerprint long")


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all id pairs ``a < b`` whose fingerprints have Hamming ``distance <= max_distance``.

    ``fingerprints`` should have one row per ``fingerprint``, with a representative ``doc_id``.

    Two points are in range if and only if their half-range neighborhoods overlap, so each point is
    expanded to those cells and joined on the cell. The defaults give about 49 cells per point, and
    one in 10**10 pairs of unrelated fingerprints shares a cell. Longer segments need fewer cells
    but produce more candidate pairs; a distance of 3 or 4 needs about 1,200 cells.
    """
    if max_distance < 0 or segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError(
            "max_distance must not be negative, and segments have 1, 2, 4, 8 or 16 bits"
        )
    points = fingerprints.select(
        "doc_id", "fingerprint", _grid_point(segment_bits).alias("cell")
    )
    left = _expand_to_neighbor_cells(
        points, (max_distance + 1) // 2, segment_bits
    ).toDF("a", "a_bits", "cell")
    right = _expand_to_neighbor_cells(points, max_distance // 2, segment_bits).toDF(
        "b", "b_bits", "cell"
    )
    # Force a sort-merge join: Spark underestimates the expanded rows and might broadcast them.
    return (
        left.join(right.hint("merge"), "cell")
        .select("a", "b", F.expr("bit_count(a_bits ^ b_bits)").alias("distance"))
        .filter((F.col("a") < F.col("b")) & (F.col("distance") <= max_distance))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the document's connected component. Only one document
    per fingerprint enters the similarity join, regardless of the number of duplicates.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    has_id = F.col("doc_id").isNotNull()
    representatives = checkpoint(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs"))
    )
    components = label_components(
        find_similar_fingerprints(representatives, max_distance)
    )
    duplicate_groups = (
        representatives.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .filter("n_docs > 1 OR component IS NOT NULL")
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component"))
    )
    component_id = F.when(has_id, F.coalesce("component", "doc_id"))
    return join_lookup(
        fingerprints, checkpoint_with_size(duplicate_groups), ["fingerprint"]
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group (smallest id) and all rows with a null id. Columns are preserved."""
    duplicates = checkpoint_with_size(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS leads"),
            F.count("*").alias("n_rows"),
        )
        .filter("NOT leads OR n_rows > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_representatives = duplicates.rows.filter("leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    deduplicated = join_decisions(
        docs, repeated_representatives, "semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.unionByName(deduplicated)


def _fingerprint_chunk(shingle_words: int, ids: pa.Array, texts: pa.Array) -> tuple:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return ids, [_fingerprint(text.lower().split(), shingle_words) for text in encoded]


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _grid_point(segment_bits: int) -> Column:
    """Return ``fingerprint`` with each segment replaced by its number of set bits."""
    mask = (1 << segment_bits) - 1
    count_exprs = [
        f"shiftleft(bigint(bit_count(shiftrightunsigned(fingerprint, {shift}) & {mask})), {shift})"
        for shift in range(0, N_BITS, segment_bits)
    ]
    return F.expr(" | ".join(count_exprs))


def _expand_to_neighbor_cells(
    points: DataFrame, n_steps: int, segment_bits: int
) -> DataFrame:
    """Expand each point to one row per cell within Manhattan distance ``n_steps``."""
    steps = [
        f"({shift}, {delta})"
        for shift in range(0, N_BITS, segment_bits)
        for delta in (-1, 1)
    ]
    offsets = sql_array(["(0, 0)", *steps], "struct<shift:int, change:int>")
    count = f"(shiftrightunsigned(cell, shift) & {(1 << segment_bits) - 1})"
    for step in range(n_steps):
        points = (
            points.select("*", F.inline(offsets))
            .filter(f"{count} + change BETWEEN 0 AND {segment_bits}")
            .withColumn(
                "cell", F.expr(f"cell ^ shiftleft({count} ^ ({count} + change), shift)")
            )
            .drop("shift", "change")
        )
        if step:
            points = points.distinct()
    return points
