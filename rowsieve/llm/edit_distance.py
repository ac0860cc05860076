"""Banded bit-parallel edit distance for small thresholds (Hyyrö, 2003)."""

from __future__ import annotations

from bisect import bisect_left


def bounded_edit_distance(a: str, b: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two strings, measured in code points.

    Returns None if the distance exceeds ``max_edits``.
    """
    if abs(len(a) - len(b)) > max_edits:
        return None
    a, b = _strip_common_prefix(a, b)
    a, b = _strip_common_prefix(a[::-1], b[::-1])

    # In the column for b[j], bit k represents the row for a[j - max_edits + k]. The band shifts
    # down one row per column, so each bit tracks one diagonal of the DP matrix.
    band_mask = (1 << 2 * max_edits + 1) - 1
    last_row_bit = 1 << 2 * max_edits
    final_diagonal_bit = 1 << max_edits + len(a) - len(b)
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = match_masks.get(char, (0, column))
        return mask >> column - last_column

    distance = abs(len(a) - len(b))
    for column in range(-max_edits, len(b)):
        if column + max_edits < len(a):
            next_char = a[column + max_edits]
            match_masks[next_char] = (
                get_match_mask(next_char, column) | last_row_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(b[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return None
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
    return distance


def _strip_common_prefix(a: str, b: str) -> tuple[str, str]:
    lengths = range(1, min(len(a), len(b)) + 1)
    prefix_len = bisect_left(lengths, True, key=lambda length: a[:length] != b[:length])
    return a[prefix_len:], b[prefix_len:]
