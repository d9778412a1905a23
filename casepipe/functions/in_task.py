"""Iterative algorithms that cannot be written as Spark expressions. They run on executors over bounded arrays."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator != 0
    )


def deconvolve(
    observed: np.ndarray, delay_shares: np.ndarray, iterations: int
) -> np.ndarray:
    """Apply Richardson-Lucy deconvolution to `observed`, using the delay distribution `delay_shares` as the kernel."""

    def correlate_with_delays(curve: np.ndarray) -> np.ndarray:
        return np.convolve(curve, delay_shares[::-1])[len(delay_shares) - 1 :]

    estimate = np.ones(len(observed))
    normalizer = correlate_with_delays(estimate)
    for _ in range(iterations):
        expected = np.convolve(estimate, delay_shares)[: len(observed)]
        estimate = estimate * _safe_divide(
            correlate_with_delays(_safe_divide(observed, expected)), normalizer
        )
    return estimate


def number_waves(
    level: np.ndarray, trough_share: float, min_root_drop: float, min_peak_share: float
) -> np.ndarray:
    """Assign each day a 1-based wave number, starting a new wave at the minimum of each significant trough.

    A trough is significant if it is at most `trough_share` of the peaks on both sides and at least `min_root_drop`
    below them on the square-root scale, which stabilizes the variance of Poisson counts. Peaks below
    `min_peak_share` of the highest peak are ignored.
    """
    min_peak = min_peak_share * level.max()

    def is_significant_trough(trough: float, peak: float) -> bool:
        return (
            peak >= min_peak
            and trough <= trough_share * peak
            and peak**0.5 - trough**0.5 >= min_root_drop
        )

    wave_numbers = np.ones(len(level), dtype=np.int32)
    peak, trough, trough_day = 0.0, 0.0, 0
    for day, value in enumerate(level.tolist()):
        if value < trough:
            trough, trough_day = value, day
        elif is_significant_trough(trough, value) and is_significant_trough(
            trough, peak
        ):
            wave_numbers[trough_day:] += 1
            peak = trough = value
        elif value > peak:
            peak = trough = value
    return wave_numbers


def local_component_roots(
    edges: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2 x n edge array and their roots: the lowest-hash node in each connected component."""
    hashes = edges.astype(np.uint64) + np.uint64(seed)
    # The SplitMix64 mixing steps are bijective, so hashes cannot collide.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    unique_hashes, ranks = np.unique(hashes.ravel(), return_inverse=True)
    nodes = np.empty(len(unique_hashes), edges.dtype)
    nodes[ranks] = edges.ravel()

    parents = np.arange(len(nodes))
    pending_edges = ranks.reshape(edges.shape)
    while pending_edges.size:
        np.minimum.at(parents, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        pending_edges = parents[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    return nodes, nodes[parents]
