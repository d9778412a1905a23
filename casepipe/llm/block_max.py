"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel 2011)."""

from typing import NamedTuple

import numpy as np

from casepipe.llm.batches import lengths_to_offsets, offsets_to_parent_indices, ranges

BLOCK_SIZE = 128

# Similarities are quantized to this precision for comparison. Ties are broken by the lowest vector index.
_STEPS = 2**30
_POSITIONS = 2**31
_SEARCH_BATCH_ENTRIES = 2**13


class Vectors(NamedTuple):
    """Sparse vectors in CSR form: vector i has the `terms` and positive `weights` in `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given indices."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = ranges(self.bounds[indices], lengths)
        return Vectors(
            lengths_to_offsets(lengths), self.terms[entries], self.weights[entries]
        )

    def alike_together(self) -> np.ndarray:
        """Return vector indices sorted by highest-weighted term, then by its weight. Vectors must be non-empty.

        Indexing in this order leaves few blocks with a high maximum for any one term, so searches prune more blocks.
        """
        top_entries = np.lexsort(
            [-self.weights, offsets_to_parent_indices(self.bounds)]
        )[self.bounds[:-1]]
        return np.lexsort([self.weights[top_entries], self.terms[top_entries]])


class BlockMaxIndex:
    """Inverted index over unit vectors, with posting lists split into blocks that store their maximum weight."""

    def __init__(self, vectors: Vectors, term_count: int, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self._blocks = max(1, -(-vectors.size // block_size))
        block_ids, local_indices = np.divmod(
            offsets_to_parent_indices(vectors.bounds), block_size
        )
        # Unused terms all map to the empty row 0, so table sizes are bounded by the indexed vectors.
        indexed_terms = np.unique(vectors.terms)
        self._rows = np.zeros(term_count, np.int64)
        row_count = len(indexed_terms) + 1
        self._rows[indexed_terms] = np.arange(1, row_count)
        posting_list_ids = self._rows[vectors.terms] * self._blocks + block_ids
        order = np.argsort(posting_list_ids, kind="stable")
        self._places = local_indices[order].astype(np.int32)
        self._weights = vectors.weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(posting_list_ids, minlength=row_count * self._blocks)
        ).astype(np.int32)
        self._maxima = np.zeros((row_count, self._blocks))
        np.maximum.at(
            self._maxima, (self._rows[vectors.terms], block_ids), vectors.weights
        )

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's `k` nearest vectors, most similar first.

        If fewer than `k` vectors share a term with a query, the remaining similarities are 0.
        """
        top_keys = np.full((queries.size, k), _POSITIONS - 1)
        non_empty_indices = np.flatnonzero(np.diff(queries.bounds))
        batch_ids = queries.bounds[non_empty_indices] // _SEARCH_BATCH_ENTRIES
        for batch_id in np.unique(batch_ids):
            query_indices = non_empty_indices[batch_ids == batch_id]
            top_keys[query_indices] = self._search(
                queries.take(query_indices), top_keys[query_indices]
            )
        quantized_cosines, reversed_indices = np.divmod(top_keys[:, ::-1], _POSITIONS)
        return _POSITIONS - 1 - reversed_indices, quantized_cosines / _STEPS

    def _search(self, queries: Vectors, top_keys: np.ndarray) -> np.ndarray:
        """Scan each query's blocks by descending upper bound, stopping once no block can improve its top k."""
        block_maxima = self._maxima[self._rows[queries.terms]]
        upper_bounds = np.add.reduceat(
            block_maxima * queries.weights[:, None], queries.bounds[:-1]
        )
        upper_bound_keys = _pack_sort_keys(
            upper_bounds + 1e-12, np.arange(self._blocks) * self._block_size
        )
        active = np.arange(queries.size)
        for next_block_ids in np.argsort(-upper_bound_keys, axis=1).T:
            active = active[
                upper_bound_keys[active, next_block_ids[active]] > top_keys[active, 0]
            ]
            if not len(active):
                break
            block_ids = next_block_ids[active]
            vector_indices = block_ids[:, None] * self._block_size + np.arange(
                self._block_size
            )
            candidate_keys = _pack_sort_keys(
                self._cosines(queries.take(active), block_ids), vector_indices
            )
            top_keys[active] = np.sort(
                np.hstack([top_keys[active], candidate_keys]), axis=1
            )[:, self._block_size :]
        return top_keys

    def _cosines(self, queries: Vectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and every vector in its corresponding block."""
        query_indices = offsets_to_parent_indices(queries.bounds)
        posting_list_ids = (
            self._rows[queries.terms] * self._blocks + block_ids[query_indices]
        )
        lengths = self._starts[posting_list_ids + 1] - self._starts[posting_list_ids]
        postings = ranges(self._starts[posting_list_ids], lengths)
        flat_indices = (
            np.repeat(query_indices, lengths) * self._block_size
            + self._places[postings]
        )
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        return np.bincount(
            flat_indices, products, queries.size * self._block_size
        ).reshape(queries.size, -1)


def _pack_sort_keys(cosines: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Pack each cosine and vector index into one integer sort key. On equal cosines, the lower index ranks higher."""
    return np.rint(cosines * _STEPS).astype(np.int64) * _POSITIONS + (
        _POSITIONS - 1 - indices
    )
