"""Chain seed matches between two texts and extend them into local alignments."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

# Floating-point tolerance, so a similarity exactly at the threshold still passes.
EPSILON = 1e-9

_SCALAR_ALIGN_THRESHOLD = 8
_WORDS_PER_BATCH = 16
_UNREACHABLE = -(1 << 29)


class Anchor(NamedTuple):
    """A run of seed matches on one diagonal; ``reach`` is the offset from first seed to last."""

    start: int
    source_start: int
    reach: int = 0


class Alignment(NamedTuple):
    """The word span ``start:stop`` of a text, aligned to a source span with ``n_edits`` edits."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    n_edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, item)`` entries."""

    def __init__(self, size: int) -> None:
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Insert a candidate entry at a zero-based index."""
        node = index + 1
        while node < len(self._best):
            self._best[node] = max(self._best[node], entry)
            node += node & -node

    def best(self, prefix_len: int) -> tuple[float, int]:
        """Return the maximum entry in the first ``prefix_len`` slots; its item is -1 if empty."""
        best = self._best[0]
        while prefix_len:
            best = max(best, self._best[prefix_len])
            prefix_len &= prefix_len - 1
        return best


def merge_matches(matches: Iterable[tuple[int, int]], max_gap: int) -> list[Anchor]:
    """Merge close ``(position, source position)`` matches on one diagonal into sorted anchors."""
    anchors: list[Anchor] = []
    prev_diagonal = prev_position = None
    for diagonal, position in sorted(
        (source - position, position) for position, source in matches
    ):
        if diagonal == prev_diagonal and position - prev_position <= max_gap:
            start, source_start, _ = anchors[-1]
            anchors[-1] = Anchor(start, source_start, position - start)
        else:
            anchors.append(Anchor(position, position + diagonal))
        prev_diagonal, prev_position = diagonal, position
    return sorted(anchors)


def chain_anchors(
    anchors: Sequence[Anchor], seed_words: int, gap_cost: float
) -> Iterator[list[Anchor]]:
    """Partition sorted anchors into collinear chains, yielding the highest-scoring chain first.

    An anchor scores the number of words it spans. Moving to the next anchor costs ``gap_cost`` per
    word advanced in either text. That cost separates into one term per anchor, so the best
    predecessor is a prefix maximum and chaining n anchors takes O(n log n) time.
    """
    ends = [(start + reach + 1, source + reach + 1) for start, source, reach in anchors]
    source_ends = sorted(source_end for _, source_end in ends)
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    score_tree = MaxFenwickTree(len(anchors))

    scores, predecessors = [], []
    for start, source_start, reach in anchors:
        while pending and ends[pending[-1]][0] <= start:
            index = pending.pop()
            entry = scores[index] + gap_cost * sum(ends[index]), index
            score_tree.offer(bisect_left(source_ends, ends[index][1]), entry)
        score, predecessor = score_tree.best(bisect_right(source_ends, source_start))
        gain = score - gap_cost * (start + source_start)
        scores.append(reach + seed_words + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    points: Iterable[tuple[int, int]],
    min_similarity: float,
    max_consecutive_edits: int,
    min_words: int = 1,
    seed_words: int = 1,
) -> Iterator[Alignment]:
    """Extend each seed of a chain in both directions, skipping seeds an alignment already covers.

    Every alignment has at least ``min_words``, and at most ``1 - min_similarity`` edits per word.
    """
    scoring = _compute_scoring_params(len(words), min_similarity, max_consecutive_edits)
    prev_stop = 0
    for pos, source_pos in points:
        if pos + seed_words <= prev_stop:
            continue
        left_context = words[prev_stop:pos][::-1], source[:source_pos][::-1]
        (n_left, n_source_left, left_edits), _ = _extend(*left_context, *scoring)
        (n_right, n_source_right, right_edits), _ = _extend(
            words[pos:], source[source_pos:], *scoring
        )
        source_span = source_pos - n_source_left, source_pos + n_source_right
        alignment = Alignment(
            pos - n_left, pos + n_right, *source_span, left_edits + right_edits
        )
        if n_left + n_right < min_words:
            thresholds = min_similarity, max_consecutive_edits, min_words
            alignment = align_through(words, source, (pos, source_pos), *thresholds)
        if alignment:
            prev_stop = alignment.stop
            yield alignment


def align_through(
    words: Sequence[int],
    source: Sequence[int],
    point: tuple[int, int],
    min_similarity: float,
    max_consecutive_edits: int,
    min_words: int,
) -> Alignment | None:
    """Return the best alignment through ``point`` that meets the thresholds, or None.

    The alignment starts and ends on matching words, but may include ends that lower its score.
    """
    pos, source_pos = point
    edit_cost, max_drop = _compute_scoring_params(
        len(words), min_similarity, max_consecutive_edits
    )
    _, heads = _extend(
        words[:pos][::-1], source[:source_pos][::-1], edit_cost, max_drop
    )
    _, tails = _extend(words[pos:], source[source_pos:], edit_cost, max_drop)
    best_score, best = -math.inf, None
    for (n_left, n_source_left, left_edits), (
        n_right,
        n_source_right,
        right_edits,
    ) in product(heads, tails):
        lengths = (n_left + n_right, n_source_left + n_source_right)
        n_edits = left_edits + right_edits
        if (
            lengths[0] < min_words
            or n_edits > (1 - min_similarity) * max(lengths) + EPSILON
        ):
            continue
        score = sum(lengths) / 2 - n_edits * edit_cost
        if score > best_score:
            source_span = source_pos - n_source_left, source_pos + n_source_right
            best_score = score
            best = Alignment(pos - n_left, pos + n_right, *source_span, n_edits)
    return best


def has_alignment_batch(
    words: np.ndarray,
    spans: np.ndarray,
    source_spans: np.ndarray,
    min_similarity: float,
    max_consecutive_edits: int,
    min_words: int,
) -> np.ndarray:
    """Return a boolean mask of the points for which ``align_through`` finds an alignment.

    Each span array has three rows of offsets into ``words``: text starts, points and text stops.
    """
    thresholds = min_similarity, max_consecutive_edits, min_words
    has_alignment = np.zeros(spans.shape[1], bool)
    pending = np.arange(spans.shape[1])
    if len(pending) > _SCALAR_ALIGN_THRESHOLD:
        sides = zip(_split_spans_at_points(spans, source_spans), (-1, 1))
        n_matches = (
            _count_matching_words(words, *side[:2], step, side[2:].min(axis=0))
            for side, step in sides
        )
        has_alignment = sum(n_matches) >= min_words
        pending = pending[~has_alignment]
    if len(pending) > _SCALAR_ALIGN_THRESHOLD:
        has_alignment[pending], needs_fallback = _align_batch(
            words, spans[:, pending], source_spans[:, pending], *thresholds
        )
        pending = pending[needs_fallback & ~has_alignment[pending]]
    for index in pending:
        span_pair = spans[:, index].tolist(), source_spans[:, index].tolist()
        texts = [memoryview(words[start:stop]) for start, _, stop in span_pair]
        point = [pos - start for start, pos, _ in span_pair]
        has_alignment[index] = align_through(*texts, point, *thresholds) is not None
    return has_alignment


def _split_spans_at_points(
    spans: np.ndarray, source_spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both texts' start offsets and lengths for extending left and right of each point."""
    (starts, pos, stops), (source_starts, source_pos, source_stops) = (
        spans,
        source_spans,
    )
    left_side = np.array(
        [pos - 1, source_pos - 1, pos - starts, source_pos - source_starts]
    )
    return left_side, np.array(
        [pos, source_pos, stops - pos, source_stops - source_pos]
    )


def _align_batch(
    words: np.ndarray,
    spans: np.ndarray,
    source_spans: np.ndarray,
    min_similarity: float,
    max_consecutive_edits: int,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the points that align and the few that need ``align_through`` to decide."""
    starts, pos, stops = spans
    edit_costs = 1 / np.maximum(1 - min_similarity, 1 / (stops - starts + 1))
    scoring = edit_costs, max_consecutive_edits * (edit_costs - 1)
    left_side, right_side = _split_spans_at_points(spans, source_spans)
    heads, head_needs_fallback = _extend_batch(words, left_side, -1, *scoring)
    tails, tail_needs_fallback = _extend_batch(words, right_side, 1, *scoring)
    has_alignment = np.zeros((2, len(pos)), bool)
    candidates = np.flatnonzero(
        heads[:, 0].max(axis=0) + tails[:, 0].max(axis=0) >= min_words
    )
    tails = tails[:, :, candidates]
    for left_edits, head in enumerate(heads[:, :, candidates]):
        lengths = head + tails
        n_edits = left_edits + np.arange(len(tails))[:, None, None]
        is_similar = n_edits <= (1 - min_similarity) * lengths + EPSILON
        has_alignment[:, candidates] |= (
            is_similar & (lengths[:, :1] >= min_words)
        ).any(axis=0)
    # The longest source prefix and the longest query prefix may come from different alignments.
    passes_by_query_len, passes_by_source_len = has_alignment
    return (
        passes_by_query_len,
        head_needs_fallback
        | tail_needs_fallback
        | passes_by_source_len & ~passes_by_query_len,
    )


def _extend_batch(
    words: np.ndarray,
    sides: np.ndarray,
    step: int,
    edit_costs: np.ndarray,
    max_drops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorized ``_extend``: find the longest prefixes ending in a match, per edit count.

    The rows of ``sides`` hold the start offsets and lengths of both texts. The second result flags
    the few pairs whose outcome depends on the order in which ``_extend`` visits the diagonals.
    """
    n_pairs = len(edit_costs)
    longest = []
    best_scores = np.zeros(n_pairs)
    needs_fallback = np.zeros(n_pairs, bool)
    active = np.arange(n_pairs)
    frontier = np.zeros((1, n_pairs), np.int32)
    min_diagonal = 0
    while len(active):
        query_starts, source_starts, query_lens, source_lens = sides[:, active].astype(
            np.int32
        )
        diagonals = min_diagonal + np.arange(len(frontier), dtype=np.int32)[:, None]
        ends = np.minimum(query_lens, source_lens - diagonals)
        positions = query_starts + step * frontier, source_starts + step * (
            frontier + diagonals
        )
        n_matches = _count_matching_words(
            words, *positions, step, (ends - frontier) * (frontier >= 0)
        )
        frontier = np.minimum(frontier + n_matches, ends)
        match_ends = (
            np.where(n_matches, frontier, _UNREACHABLE) if longest else frontier
        )
        scores = frontier + diagonals / 2 - len(longest) * edit_costs[active]
        longest.append(np.full((2, n_pairs), _UNREACHABLE, np.int32))
        longest[-1][:, active] = match_ends.max(axis=0), (match_ends + diagonals).max(
            axis=0
        )

        can_extend = (frontier < ends) & (
            scores >= best_scores[active] - max_drops[active]
        )
        best_scores[active] = np.maximum(best_scores[active], scores.max(axis=0))
        needs_fallback[active] = (
            can_extend & (scores < best_scores[active] - max_drops[active])
        ).any(axis=0)
        is_active = can_extend.any(axis=0) & ~needs_fallback[active]
        rows = np.flatnonzero(can_extend.any(axis=1))
        if len(active := active[is_active]):
            padded = np.full(
                (rows[-1] - rows[0] + 5, len(active)), _UNREACHABLE, np.int32
            )
            padded[2:-2] = np.where(can_extend, frontier, _UNREACHABLE)[
                rows[0] : rows[-1] + 1, is_active
            ]
            frontier = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
            min_diagonal += int(rows[0]) - 1
    return np.array(longest), needs_fallback


def _count_matching_words(
    words: np.ndarray,
    query_pos: np.ndarray,
    source_pos: np.ndarray,
    step: int,
    max_counts: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in the direction of ``step``."""
    is_match = words.take(query_pos, mode="clip") == words.take(source_pos, mode="clip")
    active, n_matches, offset = (
        np.flatnonzero(is_match & (max_counts > 0)),
        np.zeros_like(max_counts),
        1,
    )
    while len(active):
        # Most runs end immediately. Compare the remaining ones several words at a time.
        lookahead = (
            step * (offset + np.arange(_WORDS_PER_BATCH if offset > 1 else 1))[:, None]
        )
        windows = (
            words.take(pos.take(active) + lookahead, mode="clip")
            for pos in (query_pos, source_pos)
        )
        run_lengths = offset + np.logical_and.accumulate(np.equal(*windows)).sum(
            axis=0, dtype=np.int32
        )
        run_lengths = np.minimum(run_lengths, max_counts.take(active))
        offset = offset + len(lookahead)
        n_matches.put(active, run_lengths)
        active = active[run_lengths == offset]
    return n_matches


def _compute_scoring_params(
    n_words: int, min_similarity: float, max_consecutive_edits: int
) -> tuple[float, float]:
    """Return the penalty per edit and the maximum drop allowed below the best score (X-drop)."""
    edit_cost = 1 / max(1 - min_similarity, 1 / (n_words + 1))
    return edit_cost, max_consecutive_edits * (edit_cost - 1)


def _extend(
    query: Sequence[int], source: Sequence[int], edit_cost: float, max_drop: float
) -> tuple[tuple[int, int, int], list[tuple[int, int, int]]]:
    """Return the lengths and edit count of the best-aligned prefixes (Zhang et al., 2000).

    The second result lists the same for the longest prefixes ending in a match, per edit count.

    This is greedy X-drop extension: for each edit count, only the furthest point on each diagonal
    is kept, and only while its score is within ``max_drop`` of the best.
    """
    query_len, source_len = len(query), len(source)
    best_score, best = 0.0, (0, 0, 0)
    frontier, n_edits = {0: 0}, 0
    longest = {0: best}
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, start in frontier.items():
            pos = start
            end = min(query_len, source_len - diagonal)
            while pos < end and query[pos] == source[pos + diagonal]:
                pos += 1
            if pos > start and (n_edits not in longest or pos > longest[n_edits][0]):
                longest[n_edits] = pos, pos + diagonal, n_edits
            pos = min(pos, end)
            score = pos + diagonal / 2 - n_edits * edit_cost
            if score > best_score:
                best_score = score
                best = (pos, pos + diagonal, n_edits)
            if pos < end and score >= best_score - max_drop:
                for next_diagonal, next_pos in (
                    (diagonal, pos + 1),
                    (diagonal - 1, pos + 1),
                    (diagonal + 1, pos),
                ):
                    if next_pos > next_frontier.get(next_diagonal, -1):
                        next_frontier[next_diagonal] = next_pos
        frontier, n_edits = next_frontier, n_edits + 1
    return best, list(longest.values())
