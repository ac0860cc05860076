"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Sample seeds from each text as minimizers: the k-gram with the smallest hash in each window.
2. Join each seed to its first occurrence in the corpus. A passage shared by a million documents
   thus produces a million matches per seed rather than a quadratic number.
3. Chain the matches between each pair of documents in order, with a gap penalty.
4. Align the words around each chain to verify it and find the passage boundaries.

This finds most duplicated words cheaply. However, edits may alter a passage's sampled seeds, and
each of its seeds may first occur in some other document. A second pass therefore uses every k-gram
as a seed and compares each one not covered by a passage with all earlier documents that contain it
(see ``seed_holders``). These matches are also chained and aligned, with no minimum chain length, so
a single unedited seed is enough to find a passage.

Words are delimited by ASCII whitespace. The document with the smallest id keeps the passage, and
repeats within a single document are not removed.

Edge cases: null and empty texts are unchanged, and texts are not truncated. A row with a null
``doc_id`` is excluded from matching and keeps its text. Rows that share an id are treated as copies
of one document and have the same words removed. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import compute_once, let, stack
from rowsieve.llm.chaining import align_chain, chain_anchors, merge_matches
from rowsieve.llm.documents import (
    wrap_documents,
    select_texts_with_id,
    join_decisions,
    unwrap_documents,
)
from rowsieve.llm.seed_holders import (
    MATCHES_SCHEMA,
    SPANS_SCHEMA,
    match_source_spans,
    stretches_of,
)
from rowsieve.llm.shared_seeds import is_run_start, map_shared_seeds, iter_runs
from rowsieve.llm.tasks import map_chunks, map_partitions, map_rows
from rowsieve.llm.word_codes import WORD_BYTES, WordCodebook
from rowsieve.llm.words import Words
from rowsieve.operators.joins import checkpoint_with_size, join_aggregate
from rowsieve.sources.scratch import checkpoint, scratch_table

TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024

_SPANS_SCHEMA = "doc_id long, start int, stop int, source_id long, source_start int, source_stop int"
_PASSAGES_SCHEMA = (
    "doc_id long, passages array<struct<"
    "start int, stop int, source_id long, source_start int, source_stop int, n_edits int>>"
)


class _Passage(NamedTuple):
    start: int
    stop: int
    source_id: int
    source_start: int
    source_stop: int
    n_edits: int


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds and search parameters for detecting duplicate passages.

    Attributes:
        min_words: Minimum passage length in words.
        min_similarity: Minimum similarity, defined as one minus the word edits per word.
        seed_words: Number of words per seed.
        window: The first pass samples one seed per window of this size. The second uses all seeds.
        gap_cost: Chain penalty per word between matches. Each matched word scores one.
        max_edits_in_row: Maximum number of consecutive mismatched words within a passage.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    window: int = 16
    gap_cost: float = 0.04
    max_edits_in_row: int = 8

    def __post_init__(self) -> None:
        if self.min_reach < 0 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a passage must hold two windows of seeds, and be similar by 0 to 1"
            )

    @property
    def min_reach(self) -> int:
        """Minimum distance between the first and last seeds of a verbatim passage."""
        return self.min_words - self.seed_words - 2 * (self.window - 1)

    @property
    def margin(self) -> int:
        """Number of context words read on each side of a seed.

        Any longer passage contains a qualifying passage within this margin.
        """
        return 2 * self.min_words


def find_passages(
    docs: DataFrame, matching: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per duplicate passage and the earlier document it was found in.

    Words ``start`` to ``stop`` (zero-based, end-exclusive) of ``doc_id`` differ by ``n_edits`` from
    words ``source_start`` to ``source_stop`` of ``source_id``. Passages may overlap.
    """
    return _passages_by_document(docs, matching).select("doc_id", F.inline("passages"))


def dedup_passages(
    docs: DataFrame, matching: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and ``n_removed_words`` for each row.

    ``source_ids`` lists the earlier documents containing the removed words, and ``passages`` gives
    their positions.
    """
    return _with_cleaned_text(docs, matching).drop("doc")


def remove_repeated_passages(
    docs: DataFrame, matching: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove duplicate passages and their trailing whitespace, preserving all columns."""
    return unwrap_documents(_with_cleaned_text(docs, matching))


def _passages_by_document(docs: DataFrame, matching: PassageMatchConfig) -> DataFrame:
    """Return the duplicate ``passages`` and spans to remove (``cuts``) per affected document."""
    texts = select_texts_with_id(docs)
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = n_bytes // TEXT_BYTES_PER_BUCKET + 1
    matches = _match_sampled_seeds(texts, matching, n_buckets)
    first_pass = checkpoint(
        _merge_passages(_align(texts, matches, matching, matching.min_reach))
    )
    cuts = first_pass.drop("passages")
    codebook = WordCodebook.fit(texts, n_bytes)
    matches = _match_remaining_seeds(texts, cuts, matching, n_buckets, codebook)
    return _merge_passages(
        first_pass.drop("cuts").union(_align(texts, matches, matching, min_reach=0))
    )


def _with_cleaned_text(docs: DataFrame, matching: PassageMatchConfig) -> DataFrame:
    doc_passages = _passages_by_document(docs, matching)
    removed_positions = F.expr(
        "flatten(transform(cuts, cut -> sequence(cut[0], cut[1] - 1)))"
    )

    def join_remaining_words(words: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(words) - 1), "removed")
        return F.array_join(
            F.transform(remaining, lambda position: F.get(words, position)), ""
        )

    text = F.col("doc.text")
    body = let(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_remaining_words)
    cleaned = F.when(
        F.size("removed") > 0, F.concat(F.regexp_extract(text, r"^\s*", 0), body)
    )
    return (
        join_decisions(wrap_documents(docs), doc_passages, "left")
        .withColumn("passages", F.coalesce("passages", F.array()))
        .withColumn("removed", compute_once(F.coalesce(removed_positions, F.array())))
        .select(
            "doc_id",
            compute_once(cleaned.otherwise(text)).alias("text"),
            F.size("removed").cast("long").alias("n_removed_words"),
            F.sort_array(F.array_distinct("passages.source_id")).alias("source_ids"),
            "passages",
            "doc",
        )
    )


def _sampled_seeds(
    matching: PassageMatchConfig, ids: pa.Array, texts: pa.Array
) -> tuple:
    words = Words.as_written(texts)
    window = matching.window
    seeds = words.seeds(range(matching.seed_words))
    minima = _sliding_extreme(np.minimum, seeds, window)
    minima[~words.starts_run(window + matching.seed_words - 1)] = 0
    indices = np.flatnonzero(
        seeds == _sliding_extreme(np.maximum, minima[::-1], window)[::-1]
    )

    # Periodic text repeats the same seed. Keep only the first and last of each run in a block.
    blocks = indices - words.positions[indices] % window
    indices = indices[_is_run_boundary(seeds[indices], blocks)]
    return *_seed_columns(ids, words, seeds, indices), True


def _all_seeds(
    matching: PassageMatchConfig, ids: pa.Array, texts: pa.Array, spans: pa.ListArray
) -> tuple:
    """Return every seed, with a flag for whether it contains a word outside ``spans``."""
    words = Words.as_written(texts)
    seeds = words.seeds(range(matching.seed_words))
    row_offsets = np.cumsum(words.words_per_row) - words.words_per_row
    is_candidate = words.words_per_row[words.rows] >= matching.min_words
    for row_offset, covered_spans in zip(row_offsets, spans.to_pylist()):
        for start, stop in covered_spans or ():
            is_candidate[row_offset + start : row_offset + stop] = False
    is_candidate = _sliding_extreme(np.maximum, is_candidate, matching.seed_words)
    indices = np.flatnonzero(words.starts_run(matching.seed_words))
    return *_seed_columns(ids, words, seeds, indices), is_candidate[indices]


def _seed_columns(
    ids: pa.Array, words: Words, seeds: np.ndarray, indices: np.ndarray
) -> tuple:
    return seeds[indices], ids.to_numpy()[words.rows[indices]], words.positions[indices]


def _is_run_boundary(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the items that differ from the previous or next item in any key."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_boundary[1:] | is_boundary[:-1]


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling minimum or maximum over each value and the next ``width - 1`` values."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = reducer(values[:-step], values[step:])
        covered += step
    return values


def _match_sampled_seeds(
    texts: DataFrame, matching: PassageMatchConfig, n_buckets: int
) -> DataFrame:
    """Find the sampled seeds that each document shares with any other.

    ``matches`` is a flat array of triples ordered by position: the seed's position, followed by
    the document id and position of its first occurrence.
    """
    seed_fn = partial(_sampled_seeds, matching)
    return scratch_table(
        map_shared_seeds(texts, seed_fn, _list_matches, MATCHES_SCHEMA, n_buckets)
    )


def _list_matches(shared: np.ndarray) -> Iterator[tuple]:
    fields = "position", "first_id", "first_position"
    shared = shared[is_run_start(*(shared[name] for name in ("doc_id", *fields)))]
    matches = np.column_stack([shared[name] for name in fields])
    return (
        (doc_id, matches[run].ravel()) for doc_id, run in iter_runs(shared["doc_id"])
    )


def _match_remaining_seeds(
    texts: DataFrame,
    cuts: DataFrame,
    matching: PassageMatchConfig,
    n_buckets: int,
    codebook: WordCodebook,
) -> DataFrame:
    """Like ``_match_sampled_seeds``, for seeds outside ``cuts`` and their first matching source."""
    with_spans = join_decisions(texts, cuts, "left")
    seed_fn = partial(_all_seeds, matching)
    # Candidate sources are compared by their words, so a hash collision only costs a comparison.
    spans = map_shared_seeds(
        with_spans, seed_fn, stretches_of, SPANS_SCHEMA, n_buckets, may_collide=True
    )
    candidates = match_source_spans(texts, spans, matching, codebook)
    by_document = candidates.repartition("doc_id").sortWithinPartitions("doc_id")
    return scratch_table(map_partitions(by_document, _merge_matches, MATCHES_SCHEMA))


def _merge_matches(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Merge each document's matches, keeping the earliest source for each seed."""
    for doc_id, group in groupby(rows, itemgetter(0)):
        earliest = {}
        for _, matches in group:
            for match in matches.reshape(-1, 3).tolist():
                earliest[match[0]] = min(match, earliest.get(match[0], match))
        yield doc_id, np.ravel(sorted(earliest.values()))


def _align(
    texts: DataFrame, matches: DataFrame, matching: PassageMatchConfig, min_reach: int
) -> DataFrame:
    """Chain the matches, fetch the words around each chain from both texts, and align them.

    Periodic text produces one chain per repetition, so chains that overlap in both texts are
    grouped. Each group's words are fetched once, and its ``passages`` are returned as one row.
    """
    schema = f"{_SPANS_SCHEMA}, chains array<array<int>>"
    chained = map_rows(matches, partial(_chain_document, matching, min_reach), schema)
    chain_groups = checkpoint(
        chained.withColumn("bundle_id", F.monotonically_increasing_id())
    )

    def build_span_columns(is_source: bool, *names: str) -> dict[str, Column]:
        columns = dict(zip(("doc_id", "start", "stop"), map(F.col, names)))
        return columns | {"is_source": F.lit(is_source)}

    target_span = build_span_columns(False, "doc_id", "start", "stop")
    source_span = build_span_columns(True, "source_id", "source_start", "source_stop")
    excerpt_pairs = (
        _excerpts(
            texts, chain_groups.select("bundle_id", stack([target_span, source_span]))
        )
        .groupBy("bundle_id")
        .agg(
            F.min_by("words", "is_source").alias("ours"), F.max_by("words", "is_source")
        )
    )
    with_words = chain_groups.join(excerpt_pairs, "bundle_id").drop("bundle_id")
    return map_rows(with_words, partial(_align_chain_group, matching), _PASSAGES_SCHEMA)


def _merge_passages(found: DataFrame) -> DataFrame:
    """Merge each document's passages, dropping any contained in another from the same source."""
    grouped = found.groupBy("doc_id").agg(
        F.flatten(F.collect_list("passages")).alias("passages")
    )
    return map_rows(
        grouped, _merge_document_passages, f"{_PASSAGES_SCHEMA}, cuts array<array<int>>"
    )


def _merge_document_passages(doc_id: int, found: Iterable[dict]) -> Iterator[tuple]:
    passages = [_Passage(**fields) for fields in found]
    passages.sort(key=lambda p: (p.start, -p.stop, p.n_edits, p))
    merged = []
    cuts = []
    max_stop = 0
    max_stop_by_source = defaultdict(int)
    for passage in passages:
        if passage.stop > max_stop_by_source[passage.source_id]:
            merged.append(passage)
            max_stop_by_source[passage.source_id] = passage.stop
        if passage.stop > max_stop:
            cuts.append([max(passage.start, max_stop), passage.stop])
            max_stop = passage.stop
    yield doc_id, sorted(merged), cuts


def _excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``words``, the word hashes from ``start`` to ``stop``, for each requested ``doc_id``."""
    span_counts = checkpoint_with_size(wanted.groupBy("doc_id").count())
    requested_texts = join_decisions(texts, span_counts, "inner")
    encoded = map_chunks(
        requested_texts, _encode_chunk, "doc_id long, words binary, count long"
    )
    start = F.col("start") * WORD_BYTES
    stop = F.col("stop") * WORD_BYTES
    joined = join_aggregate(
        wanted, scratch_table(encoded), ["doc_id"], "count", "inner"
    )
    return joined.withColumn("words", F.substring("words", start + 1, stop - start))


def _encode_chunk(ids: pa.Array, texts: pa.Array, counts: pa.Array) -> tuple:
    words = Words.as_written(texts)
    hashes_per_text = np.split(
        words.hashes.astype(np.uint32), np.cumsum(words.words_per_row)[:-1]
    )
    return ids, [hashes.tobytes() for hashes in hashes_per_text], counts


def _chain_document(
    matching: PassageMatchConfig, min_reach: int, doc_id: int, matches: np.ndarray
) -> Iterator[tuple]:
    """Yield each group of overlapping chains, along with the spans to read from both texts."""
    pairs_by_source = defaultdict(list)
    for position, source_id, source_position in matches.reshape(-1, 3).tolist():
        if source_id != doc_id:
            pairs_by_source[source_id].append((position, source_position))

    for source_id, pairs in pairs_by_source.items():
        for spans, chains in _group_overlapping_chains(
            _build_chains(matching, min_reach, pairs)
        ):
            yield doc_id, *spans[:2], source_id, *spans[2:], chains


def _build_chains(
    matching: PassageMatchConfig, min_reach: int, pairs: list[tuple[int, int]]
) -> Iterator[list[int]]:
    """Yield chains spanning at least ``min_reach`` words: both texts' spans, then seed offsets."""
    anchors = merge_matches(pairs, matching.window)
    matched = set(pairs)
    margin = matching.margin
    for chain in chain_anchors(anchors, matching.seed_words, matching.gap_cost):
        first, last = chain[0], chain[-1]
        if last.start + last.reach - first.start < min_reach:
            continue
        start = max(first.start - margin, 0)
        source_start = max(first.source_start - margin, 0)
        stop_offset = last.reach + matching.seed_words + margin
        spans = (
            start,
            last.start + stop_offset,
            source_start,
            last.source_start + stop_offset,
        )
        candidates = (
            (pos + i, source_pos + i)
            for pos, source_pos, n in chain
            for i in range(n + 1)
        )
        offsets = np.array([pair for pair in candidates if pair in matched]) - (
            start,
            source_start,
        )
        yield [*spans, *offsets.ravel().tolist()]


def _group_overlapping_chains(
    chains: Iterable[list[int]],
) -> list[tuple[list[int], list[list[int]]]]:
    """Group consecutive chains that overlap in both texts, with each group's bounding spans."""
    groups, spans = [], None
    for chain in sorted(chains):
        start, stop, source_start, source_stop = chain[:4]
        if (
            not spans
            or start > spans[1]
            or source_start > spans[3]
            or source_stop < spans[2]
        ):
            groups.append((spans := chain[:4], []))
        spans[1:] = (
            max(spans[1], stop),
            min(spans[2], source_start),
            max(spans[3], source_stop),
        )
        groups[-1][1].append(chain)
    return groups


def _align_chain_group(matching: PassageMatchConfig, *bundle) -> Iterator[tuple]:
    doc_id, offset, _, source_id, source_offset, _, chains, *excerpts = bundle
    target_words, source_words = (memoryview(excerpt).cast("I") for excerpt in excerpts)
    passages = []
    for chain in chains:
        start, stop, source_start, source_stop = chain[:4].tolist()
        alignments = align_chain(
            target_words[start - offset : stop - offset],
            source_words[source_start - source_offset : source_stop - source_offset],
            chain[4:].reshape(-1, 2).tolist(),
            matching.min_similarity,
            matching.max_edits_in_row,
            matching.min_words,
            matching.seed_words,
        )
        for match in alignments:
            span = start + match.start, start + match.stop
            source_span = (
                source_start + match.source_start,
                source_start + match.source_stop,
            )
            passages.append(_Passage(*span, source_id, *source_span, match.n_edits))
    if passages:
        yield doc_id, passages
