"""Vectorized byte-pair encoding (BPE) merges over many pre-tokens, using an index from each pair to its positions."""

import heapq
from itertools import pairwise

import numpy as np

from casepipe.llm.batches import lengths_to_offsets

_TOMBSTONE = -1


class MergeTable:
    """A vocabulary's BPE merge rules in rank order, each stored as (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray):
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merges[:, 2], np.arange(len(merges)))
        if (creation_ranks[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError("every merge must rank after those that make its parts")
        self._merges = merges
        pairs = _pair(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each pre-token in `symbols` and return the resulting token ids and their offsets.

        Pre-tokens must be non-empty. The lowest-ranked pending merge is applied at all its positions at once. Only the
        adjacent pairs change, and they are indexed under their new ranks; stale entries are skipped when popped.
        """
        # Each pre-token is a doubly linked list of symbols. One shared sentinel terminates both ends of every list.
        sentinel = len(symbols)
        symbols = np.append(symbols, _TOMBSTONE).astype(np.int32)
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = next_pos[sentinel] = (
            sentinel
        )
        index = _PairIndex()

        def index_pairs(positions: np.ndarray) -> None:
            pairs = _pair(symbols[positions], symbols[next_pos[positions]])
            slots = self._pairs.searchsorted(pairs)
            is_mergeable = self._pairs[slots] == pairs
            index.add(self._ranks[slots[is_mergeable]], positions[is_mergeable])

        index_pairs(np.arange(sentinel))
        while index:
            rank, positions = index.pop_lowest()
            left, right, merged = self._merges[rank].tolist()
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _TOMBSTONE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            index_pairs(np.concatenate([prev_pos[positions], positions]))
        is_live = symbols != _TOMBSTONE
        return symbols[is_live], lengths_to_offsets(is_live)[offsets]


class _PairIndex:
    """An index from merge rank to pair positions, with a min-heap of the ranks that have entries."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)]), strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.concatenate(self._positions.pop(rank))


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of a repeated symbol, starting with the leftmost."""
    indices = np.arange(len(positions))
    overlaps_previous = np.concatenate(
        [[False], next_pos[positions[:-1]] == positions[1:]]
    )
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices))) % 2
        == 0
    ]
