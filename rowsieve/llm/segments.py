"""Segment keys for an edit distance join on lines (Li, Deng, Wang and Feng, 2011).

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains one
of them unchanged at nearly the same position. Each line is therefore indexed by its segments, and
probes the index with the few substrings that could be a segment of a line of equal or slightly
shorter length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_KEY_MASK = (1 << 63) - 1


class Probe(NamedTuple):
    """The substring ``start:stop`` of a line, looked up as a segment of lines of a given length."""

    start: int
    stop: int
    index_no: int
    is_own_segment: bool


def generate_probes(length: int, boundaries: Sequence[int]) -> list[Probe]:
    """Return the probes for a line of ``length`` against an indexed line split at ``boundaries``.

    The boundaries run from 0 to the indexed line's length. At least one unchanged segment has no
    more edits than segments on either side of it, which bounds how far it can shift.
    """
    max_edits = len(boundaries) - 2
    length_diff = length - boundaries[-1]
    probes = []
    for n_before, (start, stop) in enumerate(pairwise(boundaries)):
        n_after = max_edits - n_before
        index_no = boundaries[-1] * (max_edits + 1) + n_before
        min_shift = max(-n_before, length_diff - n_after, -start)
        max_shift = min(n_before, length_diff + n_after, length - stop)
        probes += [
            Probe(start + shift, stop + shift, index_no, shift == length_diff == 0)
            for shift in range(min_shift, max_shift + 1)
        ]
    return probes


@lru_cache(maxsize=8_192)
def even_probes(length: int, max_edits: int) -> list[Probe]:
    """Return all probes for a line against evenly segmented lines, with its own segments first."""
    n_segments = max_edits + 1
    probes = [
        probe
        for indexed_length in range(length - max_edits, length + 1)
        for probe in generate_probes(
            length, [indexed_length * k // n_segments for k in range(n_segments + 1)]
        )
    ]
    return sorted(probes, key=lambda probe: not probe.is_own_segment)


def probe_keys(line: str, probes: Sequence[Probe], parent_key: int = 0) -> list[int]:
    """Return one join key per probe by hashing its substring and index number."""
    return [
        xxh3_64_intdigest(line[start:stop].encode(), parent_key ^ index_no << 32)
        & _KEY_MASK
        for start, stop, index_no, _ in probes
    ]


def choose_balanced_cuts(sample: Sequence[str], max_edits: int) -> list[int] | None:
    """Choose segment boundaries that evenly divide the variation among equal-length lines.

    Returns None if the segments would not prune at least half of the candidate pairs.
    """
    if len(sample) < 2 or len({len(line) for line in sample}) > 1 or not sample[0]:
        return None
    chars = np.array([code_points(line) for line in sample])
    cum_variation = np.cumsum((chars[1:] != chars[:-1]).mean(axis=0))
    targets = cum_variation[-1] * np.arange(1, max_edits + 1) / (max_edits + 1)
    boundaries = [
        0,
        *(np.abs(cum_variation - targets[:, None]).argmin(axis=1) + 1).tolist(),
        len(cum_variation),
    ]

    buckets = Counter(
        (segment, line[slice(*segment)])
        for line in sample
        for segment in pairwise(boundaries)
    )
    n_pairs = sum(size * (size - 1) for size in buckets.values())
    return boundaries if 2 * n_pairs <= len(sample) * (len(sample) - 1) else None


def code_points(line: str) -> np.ndarray:
    """Return the Unicode code points of a line."""
    return np.frombuffer(line.encode("utf-32-le"), "<u4")
