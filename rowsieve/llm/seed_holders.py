"""Find an earlier occurrence of a seed whose surrounding passage also matches.

Seeds whose first occurrences are close together, as in a boilerplate phrase, form a family. Nearby
seeds of one family within a document form a span. Each span is shuffled with one region: the
encoded words around it. Spans with open seeds are queries, and spans in earlier documents are their
candidate sources. Sources are deduplicated by region, most of the remaining ones are pruned by
shared bigram count, and the rest are aligned in batches.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.chaining import EPSILON, has_alignment_batch
from rowsieve.llm.documents import join_decisions
from rowsieve.llm.shared_seeds import is_run_start, always_follows_previous, iter_runs
from rowsieve.llm.tasks import map_chunks, map_partitions
from rowsieve.llm.word_codes import CODE_BYTES, WordCodebook
from rowsieve.llm.words import Words, combine_hashes
from rowsieve.operators.joins import checkpoint_with_size, join_lookup

if TYPE_CHECKING:
    from rowsieve.llm.substring_dedup import PassageMatchConfig

REGIONS_PER_SLICE = 10_000
SPANS_SCHEMA = "doc_id long, stretches binary"
MATCHES_SCHEMA = "doc_id long, matches array<long>"

# Bit n of ``seeds`` and ``open_seeds`` represents the seed n words after ``position``.
_SPAN_DTYPE = np.dtype(
    [("family", "<i4"), ("position", "<i4"), ("seeds", "<i8"), ("open_seeds", "<i8")]
)
_SPAN_WORDS = 64
_FAMILY_WORDS = 256
_REGIONS_SCHEMA = (
    "doc_id long, family int, position int, seeds long, open_seeds long,"
    " region binary, rare_words binary"
)

_TILE_KEYS = ["family", "holder_slice", "open_slice"]
_GRANTED_SHARE = 0.6
_REGIONS_PER_BATCH = 2_048
_COUNTS_PER_BATCH = 100_000
_SPANS_PER_BATCH = 256
_PAIRS_PER_BATCH = 2_048
_MATCHES_PER_BATCH = 100_000
_BINS = 1_024
_NO_SOURCE = _SPAN_WORDS << 32
_BIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _Span(NamedTuple):
    doc_id: int
    position: int
    seeds: int
    open_seeds: int
    region: bytes
    rare_words: bytes


def stretches_of(shared: np.ndarray) -> Iterator[tuple]:
    """Group the shared seeds of a batch of documents into ``SPANS_SCHEMA`` rows.

    Seeds that are consecutive in every occurrence are collapsed into the first, which is open if
    any of them is. They have the same sources, and an alignment through the first covers them all.
    """
    run_starts = np.flatnonzero(~always_follows_previous(shared))
    is_open = shared["is_open"] & (shared["doc_id"] > shared["first_id"])
    is_open, seeds = np.logical_or.reduceat(is_open, run_starts), shared.take(
        run_starts
    )
    blocks = seeds["first_position"].astype(np.int64) // _FAMILY_WORDS
    families = combine_hashes([seeds["first_id"], blocks]).astype(np.int32)
    order = np.lexsort((families, seeds["doc_id"]))
    ids = seeds["doc_id"][order]
    families = families[order]
    positions = seeds["position"][order]

    def get_run_offsets(is_first: np.ndarray) -> np.ndarray:
        return (positions - positions[is_first][is_first.cumsum() - 1]).astype(np.int64)

    is_first = is_run_start(
        ids, families, get_run_offsets(is_run_start(ids, families)) // _SPAN_WORDS
    )
    bits = 1 << get_run_offsets(is_first)
    starts = np.flatnonzero(is_first)
    masks = [
        np.bitwise_or.reduceat(flags, starts) for flags in (bits, bits * is_open[order])
    ]
    spans = np.rec.fromarrays(
        [families[starts], positions[starts], *masks], dtype=_SPAN_DTYPE
    )
    for doc_id, run in iter_runs(ids[starts]):
        yield doc_id, zlib.compress(np.asarray(spans)[run].tobytes(), 1)


def match_source_spans(
    texts: DataFrame,
    spans: DataFrame,
    matching: PassageMatchConfig,
    codes: WordCodebook,
) -> DataFrame:
    """Return the ``matches`` of each span whose open seeds fall within a duplicate passage.

    Each match is a triple of position, source document ID and source position.

    To handle skew, the source and query spans of a hot family are salted into slices, and each
    pair of slices forms a tile. A span gets one row from each tile that contains a source for it.
    """
    sized_spans = checkpoint_with_size(spans)
    hot_families = checkpoint_with_size(
        map_chunks(
            sized_spans.rows.select("stretches"),
            _extract_families,
            "family int, is_open boolean",
        )
        .groupBy("family")
        .agg(
            F.ceil(F.count("*") / REGIONS_PER_SLICE).alias("holder_slices"),
            F.ceil(F.count_if("is_open") / REGIONS_PER_SLICE).alias("open_slices"),
        )
        .filter("holder_slices > 1")
    )
    texts_with_spans = join_decisions(texts, sized_spans, "inner")
    regions = map_chunks(
        texts_with_spans, partial(_extract_regions, matching, codes), _REGIONS_SCHEMA
    )

    def build_slice_columns(count_col: str) -> tuple[Column, Column]:
        n_slices = F.greatest(count_col, F.lit(1))
        salt = F.pmod(F.xxhash64("doc_id", "position"), n_slices)
        return salt, F.sequence(F.lit(0), n_slices - 1)

    def build_tile_key(source_slice: Column, query_slice: Column) -> Column:
        return F.struct(
            source_slice.alias("holder_slice"), query_slice.alias("open_slice")
        )

    source_salt, source_slices = build_slice_columns("holder_slices")
    query_salt, query_slices = build_slice_columns("open_slices")
    source_tiles = F.transform(
        query_slices, lambda query_slice: build_tile_key(source_salt, query_slice)
    )
    query_tiles = F.transform(
        source_slices, lambda source_slice: build_tile_key(source_slice, query_salt)
    )
    span_tiles = F.when(F.col("open_seeds") == 0, source_tiles).otherwise(
        F.array_union(source_tiles, query_tiles)
    )
    tiles = (
        join_lookup(regions, hot_families, ["family"])
        .select("*", F.inline(span_tiles))
        .withColumns(
            {
                "seeds": F.when(F.col("holder_slice") == source_salt, F.col("seeds")),
                "open_seeds": F.when(
                    F.col("open_slice") == query_salt, F.col("open_seeds")
                ),
            }
        )
        .fillna(0, ["seeds", "open_seeds"])
        .select(*_TILE_KEYS, *_Span._fields)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id", "position")
    )
    return map_partitions(tiles, partial(_match_tiles, matching, codes), MATCHES_SCHEMA)


def _extract_families(per_document: pa.Array) -> tuple:
    spans = np.frombuffer(
        b"".join(map(zlib.decompress, per_document.to_pylist())), _SPAN_DTYPE
    )
    return spans["family"].copy(), spans["open_seeds"] != 0


def _extract_regions(
    matching: PassageMatchConfig,
    codes: WordCodebook,
    ids: pa.Array,
    texts: pa.Array,
    per_document: pa.Array,
) -> tuple:
    buffers = [*map(zlib.decompress, per_document.to_pylist())]
    words = Words.as_written(texts)
    spans = np.frombuffer(b"".join(buffers), _SPAN_DTYPE)
    rows = np.repeat(
        np.arange(len(buffers)),
        [len(buffer) // _SPAN_DTYPE.itemsize for buffer in buffers],
    )
    first_positions = spans["position"]
    last_positions = (
        first_positions
        + _SPAN_WORDS
        - 1
        - _unpack_bits(spans["seeds"])[:, ::-1].argmax(axis=1)
    )
    bounds = [
        first_positions - matching.margin,
        last_positions + matching.seed_words + matching.margin,
    ]
    n_words = words.words_per_row[rows]
    bounds = np.clip(bounds, 0, n_words) + words.words_per_row.cumsum()[rows] - n_words
    regions = codes.encode(words.hashes.astype(np.uint32), bounds.T)
    return ids.take(rows), *(spans[name].copy() for name in _SPAN_DTYPE.names), *regions


def _match_tiles(
    matching: PassageMatchConfig, codes: WordCodebook, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Match tiles in batches, since most tiles contain only a few spans."""
    tiles, n_regions = [], 0
    for _, group in groupby(rows, itemgetter(slice(len(_TILE_KEYS)))):
        tile = _dedup_source_spans(
            matching, (_Span._make(row[len(_TILE_KEYS) :]) for row in group)
        )
        if any(span.open_seeds for span in tile):
            tiles.append(tile)
            n_regions += len(tile)
        if n_regions >= _REGIONS_PER_BATCH:
            yield from _match_tile_batch(matching, codes, tiles)
            tiles, n_regions = [], 0
    if tiles:
        yield from _match_tile_batch(matching, codes, tiles)


def _dedup_source_spans(
    matching: PassageMatchConfig, tile: Iterable[_Span]
) -> list[_Span]:
    """Keep only the first span as a source among spans with identical regions."""
    spans, seen = [], set()
    for span in tile:
        offset = min(span.position, matching.margin)
        dedup_key = offset, span.seeds, span.region, span.rare_words
        if dedup_key in seen:
            span = span._replace(seeds=0)
        seen.add(dedup_key)
        if span.region and (span.seeds or span.open_seeds):
            spans.append(span)
    return spans


def _match_tile_batch(
    matching: PassageMatchConfig, codes: WordCodebook, tiles: Sequence[Sequence[_Span]]
) -> Iterator[tuple]:
    """Compare each query span with growing batches of candidates until all its seeds match."""
    spans = list(chain.from_iterable(tiles))
    sizes = list(map(len, tiles))
    *columns, regions, rare_words = zip(*spans)
    columns = np.array(columns)
    words = codes.decode(b"".join(regions), b"".join(rare_words))
    bounds = np.cumsum([0, *map(len, regions)]) // CODE_BYTES
    tile_starts = np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int32)
    candidates, seeds = (
        _generate_candidates(matching, columns, tile_starts, words, bounds),
        None,
    )
    while pending := dict(islice(candidates, _SPANS_PER_BATCH)):
        seeds, batch_size = seeds or _TileSeeds(matching, columns, words, bounds), 2
        while pending:
            sources = [remaining[:batch_size] for remaining in pending.values()]
            seeds.compare(
                np.repeat(list(pending), list(map(len, sources))),
                np.concatenate(sources),
            )
            pending = {
                query: remaining[batch_size:]
                for query, remaining in pending.items()
                if len(remaining) > batch_size and seeds.is_open(query)
            }
            batch_size = min(4 * batch_size, _PAIRS_PER_BATCH // max(len(pending), 1))
    if seeds:
        yield from seeds.matches()


def _generate_candidates(
    matching: PassageMatchConfig,
    columns: np.ndarray,
    tile_starts: np.ndarray,
    words: np.ndarray,
    bounds: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query span with the earlier sources in its tile that share enough bigrams.

    An edit changes at most two bigrams, so this filter has no false negatives.
    """
    doc_ids, _, seeds, open_seeds = columns
    min_shared = (2 * matching.min_similarity - 1 - EPSILON) * matching.min_words - 1
    # The most frequent bigrams, such as those within seeds, are assumed shared instead of counted.
    n_assumed = max(int(min_shared * _GRANTED_SHARE), 0)
    postings, starts, sizes = _build_bigram_index(
        seeds != 0, tile_starts, words, bounds
    )
    n_shared = np.add.reduceat(sizes > 0, bounds[:-1], dtype=np.int32)
    query_spans = np.flatnonzero((open_seeds != 0) & (n_shared >= min_shared))
    for batch_start in range(0, len(query_spans), _SPANS_PER_BATCH):
        batch = query_spans[batch_start : batch_start + _SPANS_PER_BATCH]
        bigrams = _concat_ranges(bounds[batch], bounds[batch + 1])
        bigrams = bigrams[sizes[bigrams] > 0]
        rows = np.repeat(np.arange(len(batch)), n_shared[batch])
        ends = n_shared[batch].cumsum()
        rarest = (rows << 32 | sizes[bigrams]).argsort()[
            _concat_ranges(ends - n_shared[batch], ends - n_assumed)
        ]
        bigrams = bigrams[rarest]
        bigram_bounds = np.r_[0, (n_shared[batch] - n_assumed).cumsum()]
        n_entries = np.diff(np.r_[0, sizes[bigrams].cumsum()][bigram_bounds])

        # Each span gets a row of counters: one for itself and one per earlier span in its tile.
        widths = batch - tile_starts[batch] + 1
        for _, run in iter_runs((widths + n_entries).cumsum() // _COUNTS_PER_BATCH):
            probes = bigrams[bigram_bounds[run.start] : bigram_bounds[run.stop]]
            entries = postings[
                _concat_ranges(starts[probes], starts[probes] + sizes[probes])
            ]
            row_ends = widths[run].cumsum()
            shifts = row_ends - batch[run] - 1
            counts = np.bincount(
                entries + shifts.repeat(n_entries[run]), minlength=row_ends[-1]
            )
            hits = np.flatnonzero(counts >= math.ceil(min_shared - n_assumed))
            hit_rows = row_ends.searchsorted(hits, "right")
            queries, sources = batch[run][hit_rows], hits - shifts[hit_rows]
            is_earlier = doc_ids[sources] < doc_ids[queries]
            sources = sources[is_earlier]
            yield from (
                (query, sources[query_run])
                for query, query_run in iter_runs(queries[is_earlier])
            )


def _build_bigram_index(
    is_source: np.ndarray,
    tile_starts: np.ndarray,
    words: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index from word bigrams to the source spans that contain them.

    Returns the postings sorted by bigram and, for the bigram at each position, the start of its
    postings for the same tile and the number of those postings that precede the position.
    """
    keys = np.zeros(len(words), "<u8")
    positions, bigrams = keys.view("<u4").reshape(-1, 2).T
    positions[:] = np.arange(len(words), dtype=np.uint32)
    bigrams[:-1] = words[:-1] * _BIGRAM_HASH_MULTIPLIER + words[1:]
    keys.sort()
    span_ids = (
        np.arange(len(is_source), dtype=np.int32)
        .repeat(np.diff(bounds))
        .take(positions)
    )
    is_first = is_run_start(bigrams, tile_starts.take(span_ids))
    is_posting = is_source.take(span_ids) & (is_first | is_run_start(span_ids))
    n_before = is_posting.cumsum(dtype=np.int32) - is_posting
    posting_starts = np.maximum.accumulate(n_before * is_first)
    hits = np.flatnonzero(n_before > posting_starts)
    starts, sizes = np.zeros((2, len(words)), np.int32)
    positions = positions[hits]
    posting_starts = posting_starts[hits]
    starts[positions], sizes[positions] = (
        posting_starts,
        n_before[hits] - posting_starts,
    )
    return span_ids[is_posting], starts, sizes


class _TileSeeds:
    """Seed positions in the concatenated regions of a tile batch, and each open seed's best source.

    A repeated word produces a run of identical seeds. In that case the best source is on the
    diagonal that starts with the smallest ``lag`` from the start of the query run, which keeps the
    run contiguous. Otherwise, and to break ties, the earliest source is chosen.
    """

    def __init__(
        self,
        matching: PassageMatchConfig,
        columns: np.ndarray,
        words: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        self._matching = matching
        self._words = words
        self._bounds = bounds
        self._doc_ids, doc_positions, *masks = columns
        span_starts = bounds[:-1] + np.minimum(doc_positions, matching.margin)
        self._shifts = doc_positions - span_starts

        def unpack_seeds(mask: np.ndarray) -> tuple[np.ndarray, ...]:
            span_ids, offsets = np.nonzero(_unpack_bits(mask))
            positions = span_starts[span_ids] + offsets
            in_bounds = positions + matching.seed_words <= bounds[span_ids + 1]
            span_ids = span_ids[in_bounds]
            positions = positions[in_bounds]
            hashes = combine_hashes(
                words[positions + np.c_[: matching.seed_words]].astype(np.uint64)
            )
            is_first = is_run_start(hashes, positions - np.arange(len(positions)))
            return (
                span_ids,
                positions,
                hashes,
                positions - positions[is_first][is_first.cumsum() - 1],
            )

        source_spans, source_positions, source_hashes, source_ranks = unpack_seeds(
            masks[0]
        )
        query_spans, self._places, query_hashes, self._ranks = unpack_seeds(masks[1])
        _, seed_ids = np.unique(
            np.concatenate([source_hashes, query_hashes]), return_inverse=True
        )
        keys = source_spans << 32 | seed_ids[: len(source_hashes)]
        order = keys.argsort(kind="stable")
        self._keys = keys[order]
        self._wanted = seed_ids[len(source_hashes) :]
        self._sources = source_positions[order]
        self._source_ranks = source_ranks[order]
        self._first_open = query_spans.searchsorted(np.arange(len(bounds)))
        # Each value packs the lag into the high 32 bits and the source position into the low 32.
        self._best = np.full(len(query_hashes), _NO_SOURCE)

    def is_open(self, query: int) -> bool:
        """Return whether a later candidate could still be the best source for a seed in the span."""
        return (
            self._best[self._first_open[query] : self._first_open[query + 1]] >> 32
        ).any()

    def compare(self, queries: np.ndarray, sources: np.ndarray) -> None:
        """Align query/source span pairs, once per run of matching words containing an open seed."""
        starts = self._first_open[queries]
        stops = self._first_open[queries + 1]
        seeds = _concat_ranges(starts, stops)
        pairs = np.repeat(np.arange(len(queries)), stops - starts)
        is_open = self._best[seeds] >> 32 > 0
        seeds, pairs = seeds[is_open], pairs[is_open]
        keys = sources[pairs] << 32 | self._wanted[seeds]
        starts, stops = (
            self._keys.searchsorted(keys, side) for side in ("left", "right")
        )
        # Repeated seeds produce many diagonals, so it is cheaper to prune them in bulk.
        if has_repeats := (stops - starts).sum() > 2 * len(seeds):
            max_lengths = self._rooms(queries, sources, pairs, self._places[seeds])
            stops = np.where(max_lengths >= self._matching.min_words, stops, starts)
        if (stops - starts).sum() > _MATCHES_PER_BATCH:
            for half in zip(np.array_split(queries, 2), np.array_split(sources, 2)):
                self.compare(*half)
            return

        source_seeds = _concat_ranges(starts, stops)
        seeds = np.repeat(seeds, stops - starts)
        pairs = np.repeat(pairs, stops - starts)
        diagonals = (pairs << 32) + self._sources[source_seeds] - self._places[seeds]
        order = diagonals.argsort(kind="stable")
        seeds = seeds[order]
        pairs = pairs[order]
        source_seeds = source_seeds[order]
        positions = self._places[seeds]
        source_positions = self._sources[source_seeds]
        lags = np.maximum(self._ranks[seeds] - self._source_ranks[source_seeds], 0)
        is_first = is_run_start(diagonals[order])
        is_first[1:] |= np.diff(positions) > self._matching.seed_words
        run_starts = np.flatnonzero(is_first)
        run_ends = np.flatnonzero(np.roll(is_first, -1))
        pending = np.lexsort(
            (source_positions[run_starts], lags[run_starts], queries[pairs[run_starts]])
        )
        if has_repeats:
            max_lengths = self._rooms(
                sources,
                queries,
                pairs[run_starts[pending]],
                source_positions[run_starts[pending]],
            )
            pending = pending[
                max_lengths + 1
                > self._matching.min_words * self._matching.min_similarity
            ]

        # Align the top-ranked runs of each span first, as they usually make the rest redundant.
        scores, top_k = lags << 32 | source_positions, 2
        while len(pending):
            pending = pending[
                np.logical_or.reduceat(scores < self._best[seeds], run_starts)[pending]
            ]
            run_queries = queries[pairs[run_starts[pending]]]
            in_batch = (
                np.arange(len(pending)) - run_queries.searchsorted(run_queries) < top_k
            )
            in_batch |= not has_repeats
            batch = pending[in_batch]
            pending = pending[~in_batch]
            top_k = 16 * top_k
            first, last = run_starts[batch], run_ends[batch]
            is_aligned = self._align(
                self._around(queries[pairs[first]], positions[first], positions[last]),
                self._around(
                    sources[pairs[first]],
                    source_positions[first],
                    source_positions[last],
                ),
            )
            matched = _concat_ranges(first[is_aligned], last[is_aligned] + 1)
            np.minimum.at(self._best, seeds[matched], scores[matched])

    def matches(self) -> Iterator[tuple]:
        """Return a ``MATCHES_SCHEMA`` row for each span with at least one matched seed."""
        is_matched = self._best < _NO_SOURCE
        word_indices = np.array(
            [self._places[is_matched], self._best[is_matched].astype(np.int32)]
        )
        queries, sources = span_ids = (
            self._bounds.searchsorted(word_indices, "right") - 1
        )
        positions, source_positions = word_indices + self._shifts[span_ids]
        matches = np.column_stack([positions, self._doc_ids[sources], source_positions])
        return (
            (self._doc_ids[query], matches[run].ravel())
            for query, run in iter_runs(queries)
        )

    def _align(
        self, query_windows: np.ndarray, source_windows: np.ndarray
    ) -> np.ndarray:
        matching = self._matching
        thresholds = (
            matching.min_similarity,
            matching.max_edits_in_row,
            matching.min_words,
        )
        return has_alignment_batch(
            self._words, query_windows, source_windows, *thresholds
        )

    def _rooms(
        self,
        spans: np.ndarray,
        other_spans: np.ndarray,
        pairs: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the alignment length, in words, around each position.

        An alignment cannot cross a long run of words that are missing from the other span.
        Words are looked up in hash bins, and collisions can only loosen the bound.
        """

        def get_word_bins(span_ids: np.ndarray) -> np.ndarray:
            starts = self._bounds[span_ids]
            stops = self._bounds[span_ids + 1]
            bin_offsets = np.repeat(np.arange(len(span_ids)) * _BINS, stops - starts)
            return bin_offsets + (
                self._words[_concat_ranges(starts, stops)] & _BINS - 1
            )

        is_present = np.zeros(len(other_spans) * _BINS, bool)
        is_present[get_word_bins(other_spans)] = True
        hits = np.r_[-1, np.flatnonzero(is_present[get_word_bins(spans)])]
        # An alignment attempts one more edit after reaching its edit limit.
        is_first = np.r_[True, np.diff(hits) - 1 > self._matching.max_edits_in_row + 1]
        run_starts = hits[is_first]
        run_ends = hits[np.roll(is_first, -1)]
        stops = self._bounds[spans + 1]
        shifts = (stops - self._bounds[spans]).cumsum() - stops
        run_ids = run_starts.searchsorted(positions + shifts[pairs], "right") - 1
        return (run_ends - run_starts + 1)[run_ids]

    def _around(
        self,
        span_ids: np.ndarray,
        first_positions: np.ndarray,
        last_positions: np.ndarray,
    ) -> np.ndarray:
        margin = self._matching.margin
        starts = np.maximum(first_positions - margin, self._bounds[span_ids])
        stops = np.minimum(
            last_positions + self._matching.seed_words + margin,
            self._bounds[span_ids + 1],
        )
        return np.array([starts, first_positions, stops])


def _unpack_bits(masks: np.ndarray) -> np.ndarray:
    return np.unpackbits(masks.copy().view(np.uint8), bitorder="little").reshape(
        -1, _SPAN_WORDS
    )


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(stops - sizes.cumsum(), sizes)
