"""Build a sequence packing plan from a length histogram (Krell et al., 2021).

Lengths are integer sizes, and ``histogram[size]`` is the number of pieces of that size. Runtime
depends on the number of sizes, not the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

PackingStrategy = tuple[int, ...]

_TOLERANCE = 1e-9
_STEPS_PER_SIZE = 5


def plan_sequences(
    histogram: Sequence[int], max_depth: int = 3
) -> Counter[PackingStrategy]:
    """Return packing strategies (the piece sizes in one sequence) and their repeat counts.

    The histogram's last index is the sequence capacity. The plan uses every piece exactly once.

    All strategies that fill a sequence with up to ``max_depth`` pieces are fitted to the histogram
    by non-negative least squares. Repeat counts are rounded and capped by the available pieces.
    Remaining pieces are packed greedily, with no depth limit.
    """
    capacity = len(histogram) - 1
    strategies = list(enumerate_strategies(capacity, max_depth))
    repeats = fit_repeat_counts(strategies, histogram)

    remaining_counts = list(histogram)
    plan = Counter()

    def apply_strategy(strategy: PackingStrategy, max_repeats: float) -> None:
        n_repeats = min(
            max_repeats,
            *(remaining_counts[size] // n for size, n in Counter(strategy).items()),
        )
        plan[strategy] += n_repeats
        for size in strategy:
            remaining_counts[size] -= n_repeats

    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        apply_strategy(strategies[index], round(repeats[index]))
    while strategy := _build_greedy_strategy(remaining_counts):
        apply_strategy(strategy, np.inf)
    return +plan


def enumerate_strategies(
    capacity: int, max_depth: int, max_size: int | None = None
) -> Iterator[PackingStrategy]:
    """Yield all ways to fill ``capacity`` exactly with up to ``max_depth`` sizes, largest first."""
    if capacity == 0:
        yield ()
        return
    for size in range(min(capacity, max_size or capacity), 0, -1):
        if size * max_depth < capacity:
            return
        for rest in enumerate_strategies(capacity - size, max_depth - 1, size):
            yield size, *rest


def fit_repeat_counts(
    strategies: Sequence[PackingStrategy], histogram: Sequence[int]
) -> np.ndarray:
    """Fit strategy repeat counts to the histogram by non-negative least squares (NNLS).

    The Lawson-Hanson active-set method selects no more strategies than there are sizes, so
    rounding the repeat counts introduces little error.
    """
    max_depth = max(map(len, strategies))
    sizes = np.array(
        [strategy + (0,) * (max_depth - len(strategy)) for strategy in strategies]
    )
    scale = max(*histogram, 1)
    target = np.array(histogram) / scale
    active, repeats = np.empty(0, int), np.empty(0)

    def build_count_matrix(indices: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(indices), len(target)))
        np.add.at(
            counts,
            (np.arange(len(indices))[:, None], sizes[indices]),
            sizes[indices] > 0,
        )
        return counts

    for _ in range(_STEPS_PER_SIZE * len(target)):
        neg_gradient = (target - repeats @ build_count_matrix(active))[sizes].sum(
            axis=1
        )
        neg_gradient[active] = 0
        if neg_gradient.max() <= _TOLERANCE:
            break
        active = np.append(active, neg_gradient.argmax())
        repeats = np.append(repeats, 0.0)
        while True:
            counts = build_count_matrix(active)
            unconstrained = np.linalg.solve(counts @ counts.T, counts @ target)
            is_negative = unconstrained < 0
            if not is_negative.any():
                repeats = unconstrained
                break
            # Step towards the unconstrained solution until a repeat count reaches zero, then
            # remove that strategy from the active set.
            step = (
                repeats[is_negative]
                / (repeats[is_negative] - unconstrained[is_negative])
            ).min()
            repeats += step * (unconstrained - repeats)
            active = active[repeats > _TOLERANCE]
            repeats = repeats[repeats > _TOLERANCE]
    return np.bincount(active, repeats * scale, len(strategies))


def _build_greedy_strategy(remaining_counts: Sequence[int]) -> PackingStrategy:
    """Fill one sequence by repeatedly adding the largest remaining piece that fits."""
    remaining_capacity = len(remaining_counts) - 1
    strategy = []
    for size in range(remaining_capacity, 0, -1):
        n_pieces = min(remaining_counts[size], remaining_capacity // size)
        strategy += [size] * n_pieces
        remaining_capacity -= size * n_pieces
    return tuple(strategy)
