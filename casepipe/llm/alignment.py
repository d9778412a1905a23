"""Banded alignment of two sequences (Ukkonen 1985) in linear space."""

import numpy as np

_LOOK_AHEAD = np.arange(96)


def edit_distance_within(
    source: np.ndarray, target: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance between two sequences of non-negative numbers, or None if it exceeds `max_edits`.

    For each edit count, only the furthest-reaching point on each diagonal is stored, and only for the band of
    diagonals from which the end is still reachable within `max_edits`.
    """
    rows, columns = len(source), len(target)
    if max(rows, columns) - _multiset_overlap(source, target) > max_edits:
        return None
    source = np.append(source, -1)
    target = np.append(target, -2)
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    last_rows = np.minimum(rows, columns - diagonals)
    start_index = max_edits + 1
    end_index = max_edits + 1 + columns - rows
    frontier = np.full(len(diagonals), -rows - columns - 2)
    frontier[start_index] = -1
    for edits in range(max_edits + 1):
        low = max(start_index - min(edits, rows), end_index - (max_edits - edits))
        high = (
            min(start_index + min(edits, columns), end_index + (max_edits - edits)) + 1
        )
        next_rows = np.maximum(
            np.maximum(frontier[low:high], frontier[low + 1 : high + 1]) + 1,
            frontier[low - 1 : high - 1],
        )
        frontier[low:high] = _extend_diagonals(
            source,
            target,
            np.minimum(next_rows, last_rows[low:high]),
            diagonals[low:high],
        )
        if frontier[end_index] == rows:
            return edits
    return None


def _multiset_overlap(source: np.ndarray, target: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the number of matches in any alignment."""
    source, target = np.sort(source), np.sort(target)
    occurrence_index = np.arange(len(source)) - source.searchsorted(source)
    return np.count_nonzero(
        occurrence_index
        < target.searchsorted(source, "right") - target.searchsorted(source)
    )


def _extend_diagonals(
    source: np.ndarray, target: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance along each diagonal for as long as the elements match."""
    active = (source[rows] == target[rows + diagonals]).nonzero()[0]
    while len(active):
        positions = rows[active, None] + _LOOK_AHEAD
        matches = source.take(positions, mode="clip") == target.take(
            positions + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, len(_LOOK_AHEAD), matches.argmin(axis=1))
        active = active[all_match]
    return rows
