"""NumPy helpers for hashing, sorting and grouping runs of equal values."""

from __future__ import annotations

import numpy as np

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer. The high bits are the best mixed."""
    hashes = values.astype(np.uint64)
    hashes *= _GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= _GOLDEN_RATIO_64
    return hashes


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where a new run starts in any of the equal-length columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of signed 64-bit integers, several times faster for hashes.

    A first pass sorts the high bits with each index packed into the low bits, which leaves the
    input to the final stable sort nearly sorted.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    approx_order = hashes & ~index_mask
    approx_order |= np.arange(len(hashes))
    approx_order.sort()
    approx_order &= index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    sorted_hashes = sorted_hashes[is_run_start]
    is_run_start[:1] = False
    ranks = np.cumsum(is_run_start, dtype=np.min_scalar_type(len(order)))
    inverse = np.empty_like(order)
    inverse[order] = ranks
    return sorted_hashes, inverse


def sorted_join_indices(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index arrays ``i`` and ``j`` for which ``probe_keys[i] == sorted_keys[j]``."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, side="right") - starts
    return np.repeat(np.arange(len(probe_keys)), counts), np.repeat(
        starts, counts
    ) + positions_within_runs(counts)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)
