"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford 2019) over word shingles.

Each shingle is labelled with its occurrence index within its text. Each hash function selects the few labelled
shingles with the smallest hashes, and the sketch lists them in text order. Two texts get the same sketch only if
they share those shingles in the same order, which is likely if and only if their edit distance is small.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casepipe.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    encode_words,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SELECTED_SENTINEL = np.iinfo(np.uint64).max


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 32-bit hash of each whitespace-delimited word, and the per-text offsets."""
    words = encode_words(pc.utf8_split_whitespace(texts))
    lowercased = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, lowercased), np.uint32, len(lowercased)
    )
    return hashes.view(np.int32)[words.codes], words.bounds


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 63-bit hash of each `width`-word shingle, and the per-text offsets. Shorter texts yield one shingle."""
    padded = np.insert(words.astype(np.uint64), np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = _mix(hashes + padded[shift : shift + len(hashes)])
    counts = np.maximum(np.diff(offsets) - width + 1, 1)
    starts = offsets[:-1] + width * np.arange(len(counts))
    return (hashes[ranges(starts, counts)] >> 1).view(np.int64), lengths_to_offsets(
        counts
    )


def compute_sketches(
    shingles: np.ndarray, offsets: np.ndarray, sketch_count: int, sketch_length: int
) -> np.ndarray:
    """Return `sketch_count` sketch hashes per text, each over `sketch_length` shingles, or all if it has fewer."""
    shingles = shingles.view(np.uint64)
    labelled = _mix(_mix(shingles) + _occurrence_indices(shingles, offsets))
    # Store the position in the low bits of each hash, so the minimum also gives the argmin.
    position_mask = np.uint64(2**32 - 1)
    positions = np.arange(len(shingles), dtype=np.uint64)
    padded_shingles = np.append(shingles, np.uint64(0))
    result = np.empty((len(offsets) - 1, sketch_count), np.uint64)
    for sketch_idx, multiplier in enumerate(
        _mix(_mix(np.arange(1, sketch_count + 1, dtype=np.uint64))) | np.uint64(1)
    ):
        hashes = labelled * multiplier
        hashes &= ~position_mask
        hashes |= positions
        selected_positions = np.empty((sketch_length, len(result)), np.int64)
        for rank in range(sketch_length):
            min_hashes = np.minimum.reduceat(hashes, offsets[:-1])
            selected_positions[rank] = np.minimum(
                min_hashes & position_mask, len(shingles)
            )
            hashes[selected_positions[rank, min_hashes != _SELECTED_SENTINEL]] = (
                _SELECTED_SENTINEL
            )
        sketch = np.full(len(result), multiplier)
        for shingle_positions in np.sort(selected_positions, axis=0):
            sketch = _mix(sketch + padded_shingles[shingle_positions])
        result[:, sketch_idx] = sketch
    return result.view(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _occurrence_indices(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_shingle_keys = shingles + _mix(
        offsets_to_parent_indices(offsets).view(np.uint64)
    )
    order = np.argsort(text_shingle_keys, kind="stable")
    sorted_keys = text_shingle_keys[order]
    indices = np.arange(len(order))
    is_first = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    prior_counts = np.empty(len(order), np.uint64)
    prior_counts[order] = indices - np.maximum.accumulate(indices * is_first)
    return prior_counts
