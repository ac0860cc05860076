"""Detect benchmark contamination in training documents using spaced seeds.

A mask such as ``11101111`` hashes some words in a window and ignores the rest, so its seed is
unchanged when an ignored word is substituted. The masks are validated to be lossless: at least one
seed matches wherever the allowed substitutions fall in an overlap. Documents and benchmark items
are joined on seed, and each candidate match is then verified by comparing the surrounding words.
Matching ignores case and punctuation.

Edge cases: null and empty texts, on either side, never match. Texts are not truncated. A row with
a null ``doc_id`` is reported as clean, and an item with a null ``item_id`` is matched normally.
Duplicate rows and items only affect the number of rows in the report. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import compute_once, typed_literal
from rowsieve.llm.bloom import BloomFilter
from rowsieve.llm.documents import select_texts_with_id, exclude_documents
from rowsieve.llm.tasks import map_chunks
from rowsieve.llm.words import NO_WORD, Words, combine_hashes
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import scratch_table


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and seed masks for matching a document to a benchmark item.

    An item shorter than ``n_words`` must match over its full length, with as many substitutions
    as the masks tolerate at that length. An item shorter than every mask is too short to indicate
    contamination and never matches.

    Attributes:
        n_words: Number of consecutive words that must align.
        max_replaced: Maximum number of those words that may differ.
        masks: Spaced seed patterns; ``1`` marks a hashed word and ``0`` an ignored word.
    """

    n_words: int = 13
    max_replaced: int = 2
    masks: tuple[str, ...] = ("11101111", "1101110011", "11010010111")

    def __post_init__(self) -> None:
        if self.tolerance(self.n_words) < self.max_replaced:
            raise ValueError(
                f"the masks miss some overlaps with {self.max_replaced} replaced words"
            )

    @property
    def lead(self) -> int:
        """Maximum number of words by which the start of an overlap can precede its seed."""
        return self.n_words - min(map(len, self.masks))

    def tolerance(self, n_words: int) -> int:
        """Return how many substitutions in ``n_words`` words always leave a seed intact.

        The result is capped at ``max_replaced``, and is -1 if no mask fits.
        """
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(n_words - len(mask) + 1)
        ]
        for n_replaced in range(self.max_replaced + 1):
            for replaced_positions in combinations(range(n_words), n_replaced):
                if not any(seed.isdisjoint(replaced_positions) for seed in placements):
                    return n_replaced - 1
        return self.max_replaced


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``start`` and ``stop`` (the half-open word range in the
    document covering all of the pair's overlaps), and ``n_replaced`` (the number of substitutions
    in the closest match).

    A bounded-size Bloom filter drops most seeds absent from the benchmark on the map side. The
    texts themselves are never shuffled.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))
    )
    item_seeds = checkpoint_with_size(
        _extract_seeds(items, overlap)
        .selectExpr("seed", "id AS item_id", "width", "context AS item_context")
        .distinct()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds.rows, "seed", item_seeds.n_rows)
    )
    doc_seeds = _extract_seeds(
        select_texts_with_id(docs),
        overlap,
        lambda seeds: bloom_filter.value.may_hold(seeds),
    )
    doc_seeds = doc_seeds.selectExpr("seed", "id AS doc_id", "position", "context")
    if not item_seeds.is_small:
        doc_seeds = scratch_table(
            doc_seeds
        )  # The join reads these twice, first to detect skew.
    return (
        _verify_candidates(
            join_lookup(doc_seeds, item_seeds, ["seed"], "inner"), overlap
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("width")).alias("stop"),
            F.min("n_replaced").alias("n_replaced"),
        )
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and per-item ``overlaps`` for each row."""
    sorted_overlaps = F.sort_array(
        F.collect_list(F.struct("item_id", "start", "stop", "n_replaced"))
    )
    overlaps_by_doc = (
        find_overlaps(docs, benchmark, overlap)
        .groupBy("doc_id")
        .agg(sorted_overlaps.alias("found"))
    )
    overlaps = F.coalesce("found", F.array())
    return (
        docs.select("doc_id")
        .join(overlaps_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("found").isNotNull().alias("contaminated"),
            F.size(overlaps).alias("n_items"),
            overlaps.alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    contaminated_ids = (
        find_overlaps(docs, benchmark, overlap).select("doc_id").distinct()
    )
    return exclude_documents(docs, contaminated_ids)


def _extract_seeds(
    texts: DataFrame, overlap: OverlapConfig, is_wanted: Callable | None = None
) -> DataFrame:
    """Extract a seed for every mask and position, with the context words an overlap could span."""
    schema = "seed long, id long, position int, width int, context array<long>"
    return map_chunks(texts, partial(_extract_chunk_seeds, overlap, is_wanted), schema)


def _extract_chunk_seeds(
    overlap: OverlapConfig, is_wanted: Callable | None, ids: pa.Array, texts: pa.Array
) -> tuple:
    words = Words.folded(texts)
    seeds_per_mask = []
    for mask in overlap.masks:
        seeds = words.seeds(_mask_offsets(mask)).view(np.int64)
        is_selected = words.starts_run(len(mask))
        if is_wanted:
            is_selected &= is_wanted(seeds)
        seeds_per_mask.append((seeds[is_selected], np.flatnonzero(is_selected)))
    seeds, word_idx = map(np.concatenate, zip(*seeds_per_mask))
    context_offsets = range(-overlap.lead, overlap.n_words)

    # When a text repeats the same seed and context, only the first and last occurrences are needed.
    dedup_keys = combine_hashes(
        chain(
            [seeds, words.rows[word_idx]],
            (words.near(word_idx, offset) for offset in context_offsets),
        )
    )
    first_idx, last_idx_from_end = (
        np.unique(keys, return_index=True)[1] for keys in (dedup_keys, dedup_keys[::-1])
    )
    keep_idx = np.union1d(first_idx, len(dedup_keys) - 1 - last_idx_from_end)
    seeds, word_idx, row_idx = (
        seeds[keep_idx],
        word_idx[keep_idx],
        words.rows[word_idx[keep_idx]],
    )

    context_matrix = np.stack(
        [words.near(word_idx, offset) for offset in context_offsets], axis=1
    ).view(np.int64)
    contexts = pa.FixedSizeListArray.from_arrays(
        context_matrix.ravel(), len(context_offsets)
    )
    widths = np.minimum(words.words_per_row[row_idx], overlap.n_words)
    return seeds, ids.take(row_idx), words.positions[word_idx], widths, contexts


def _verify_candidates(candidates: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the matching windows of ``width`` words around each seed hit.

    A window matches if it lies within both texts and does not exceed the substitution tolerance.
    """
    alignment_sql = f"""array_join(zip_with(context, item_context, (ours, theirs) -> CASE
        WHEN ours = {NO_WORD} OR theirs = {NO_WORD} THEN '-' WHEN ours = theirs THEN '=' ELSE 'x'
        END), '')"""
    tolerances = [overlap.tolerance(width) for width in range(overlap.n_words + 1)]
    return (
        candidates.withColumn("marks", compute_once(F.expr(alignment_sql)))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(overlap.lead))))
        .withColumn("flaws", F.expr("replace(substr(marks, shift + 1, width), '=')"))
        .withColumn("n_replaced", F.length("flaws"))
        .filter(~F.col("flaws").contains("-"))
        .filter(
            F.col("n_replaced")
            <= typed_literal(tolerances, "array<int>")[F.col("width")]
        )
        .withColumn("start", F.col("position") - overlap.lead + F.col("shift"))
    )
