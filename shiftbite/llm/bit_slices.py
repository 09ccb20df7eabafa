"""Bit-sliced Hamming search within buckets, comparing 64 fingerprint pairs per machine word."""

from __future__ import annotations

import numpy as np

from shiftbite.llm.arrays import positions_within_runs

LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8
_PROBES_PER_STEP = 2048


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant first."""
    word_bytes = np.ascontiguousarray(words, "<u8").view(np.uint8)
    return np.unpackbits(word_bytes, bitorder="little").reshape(-1, LANES)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``j`` of element ``[p, b]`` is bit ``p`` of fingerprint ``64 * b + j``.
    """
    blocks = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, 64
    )
    packed = np.packbits(blocks.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block; return (comparison, lane) matches.

    The 64 distances of a comparison are stored as vertical counters, one word per counter bit,
    initialized so that they overflow on exceeding ``radius``. A carry-save adder consumes two
    planes at a time, and a comparison is pruned once all of its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(probes)), np.uint64)
    counters[[bit for bit in range(counter_bits) if initial_count >> bit & 1]] = (
        _ALL_LANES
    )
    comparisons = np.arange(len(probes))
    lane_masks = lane_masks.copy()

    for first_plane in range(0, 64, _PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            a, b = (
                planes[p, blocks] ^ (probes >> p & 1) * _ALL_LANES
                for p in (plane, plane + 1)
            )
            carry = (a & b) | ((a ^ b) & counters[0])
            counters[0] ^= a ^ b
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lane_masks &= ~carry
        active = np.flatnonzero(lane_masks)
        comparisons, probes, blocks = (
            comparisons[active],
            probes[active],
            blocks[active],
        )
        lane_masks = lane_masks[active]
        counters = counters[:, active]

    match, lane = np.nonzero(unpack_bits(lane_masks))
    return comparisons[match], lane


def find_spanning_edges(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that connect fingerprints within ``radius`` inside each contiguous bucket.

    Matches are merged with union-find as they are found, giving at most one edge per fingerprint.
    """
    planes = to_bit_planes(fingerprints)
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    probe_rows = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    for offset in range(0, len(probe_rows), _PROBES_PER_STEP):
        rows = probe_rows[offset : offset + _PROBES_PER_STEP]
        block_counts = (ends[rows] - 1) // LANES - (rows + 1) // LANES + 1
        rows = np.repeat(rows, block_counts)
        blocks = (rows + 1) // LANES + positions_within_runs(block_counts)
        lane_masks = _lane_mask_from(rows + 1 - blocks * LANES) & ~_lane_mask_from(
            ends[rows] - blocks * LANES
        )
        match, lane = match_lanes_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        roots = _union_sets(
            roots, node_ids[rows[match]], node_ids[blocks[match] * LANES + lane]
        )
    is_non_root = roots != np.arange(len(roots))
    return distinct[is_non_root], distinct[roots[is_non_root]]


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(first_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(first_lane < LANES, shifted, np.uint64(0))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing ``a[i]`` and ``b[i]``, and return each node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
