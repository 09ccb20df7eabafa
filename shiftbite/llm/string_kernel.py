"""A gap-weighted subsequence kernel (Lodhi et al., 2002), and an SVM on its Nyström features."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shiftbite.llm.arrays import sorted_join_indices, run_starts, hash_integers

# Subsequences are hashed to this many bits so that fetching a weight is a single table lookup.
_FEATURE_BITS = 22
_GAP_BITS = 4
_WORDS_PER_BATCH = 2048
_ROUNDING_TOLERANCE = 1e-3


class SparseFeatures(NamedTuple):
    """A sparse COO matrix sorted by word. Rows are L2-normalized, or empty if the word is too short."""

    word: np.ndarray
    subsequence: np.ndarray
    value: np.ndarray


class SpanPrefixSums(NamedTuple):
    """Prefix sums for computing the length and total weight of any span of words.

    The concatenation of words i to j has ``ends[j] - starts[i]`` characters. Unless it is very
    short, its subsequence weights sum to ``opening[i] + closing[j]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    opening: np.ndarray
    closing: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared subsequences, including start and end boundary markers.

    Each occurrence is weighted by a factor of ``decay`` per skipped character, up to ``max_gaps``
    skips. An inserted character therefore only weakens a match, whereas it would break a substring
    match.
    """

    lengths: tuple[int, ...] = (4,)
    decay: float = 0.7
    max_gaps: int = 2

    def features(self, words: Sequence[str]) -> SparseFeatures:
        """Return explicit feature vectors for non-empty words. The kernel is their inner product."""
        codes = np.frombuffer(
            "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
        )
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        char_to_word = np.repeat(np.arange(len(words), dtype=np.uint64), sizes)
        remaining_chars = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
        pos_hashes = [
            hash_integers(codes + (pos << 21)) for pos in range(max(self.lengths))
        ]

        entries = []
        for length, gaps in itertools.product(self.lengths, range(self.max_gaps + 1)):
            span = length + gaps
            starts = np.flatnonzero(remaining_chars >= span)
            word_and_gap_bits = (
                char_to_word[starts] << (_FEATURE_BITS + _GAP_BITS) | gaps
            )
            endpoint_hashes = (
                pos_hashes[0][starts] + pos_hashes[length - 1][starts + span - 1]
            )
            for offsets in itertools.combinations(range(1, span - 1), length - 2):
                hashes = sum(
                    (
                        pos_hashes[n][starts + offset]
                        for n, offset in enumerate(offsets, 1)
                    ),
                    endpoint_hashes,
                )
                entries.append(
                    hashes >> (64 - _FEATURE_BITS) << _GAP_BITS | word_and_gap_bits
                )

        entries = np.sort(np.concatenate(entries)).view(np.int64)
        starts = run_starts(entries >> _GAP_BITS)
        gap_weights = self.decay ** np.arange(2**_GAP_BITS)
        values = np.add.reduceat(gap_weights[entries & (2**_GAP_BITS - 1)], starts)
        keys = entries[starts] >> _GAP_BITS
        word_ids = keys >> _FEATURE_BITS
        values /= np.sqrt(np.bincount(word_ids, values * values))[word_ids]
        return SparseFeatures(word_ids, keys & (2**_FEATURE_BITS - 1), values)

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        landmark_features = self.features(landmarks)
        order = np.argsort(landmark_features.subsequence, kind="stable")
        landmark_ids, feature_ids, values = (
            column[order] for column in landmark_features
        )
        blocks = []
        for batch in _split_into_batches(words, _WORDS_PER_BATCH // 8):
            batch_features = self.features(batch)
            left_idx, right_idx = sorted_join_indices(
                batch_features.subsequence, feature_ids
            )
            flat_idx = (
                batch_features.word[left_idx] * len(landmarks) + landmark_ids[right_idx]
            )
            products = batch_features.value[left_idx] * values[right_idx]
            blocks.append(np.bincount(flat_idx, products, len(batch) * len(landmarks)))
        return np.concatenate(blocks).reshape(len(words), len(landmarks))


@dataclass(frozen=True)
class KernelSVM:
    """An SVM with decision function ``bias + sum(coefficient * kernel(word, landmark))``."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: np.ndarray
    bias: float

    def weights(self) -> np.ndarray:
        """Return per-subsequence primal weights, making scoring cost independent of landmark count."""
        landmark_ids, feature_ids, values = self.kernel.features(self.landmarks)
        table = np.zeros(2**_FEATURE_BITS, np.float32)
        np.add.at(table, feature_ids, values * self.coefficients[landmark_ids])
        return table

    def margins(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return the decision value of each word, given this model's :meth:`weights`."""
        sums = [np.zeros(0)]
        for batch in _split_into_batches(words, _WORDS_PER_BATCH):
            word_ids, feature_ids, values = self.kernel.features(batch)
            sums.append(
                np.bincount(word_ids, values * weights[feature_ids], len(batch))
            )
        return np.concatenate(sums) + self.bias

    def run_sums(self, words: Sequence[str], weights: np.ndarray) -> SpanPrefixSums:
        """Compute weight prefix sums for all spans of ``words`` in one pass over the characters."""
        kernel, shift = self.kernel, 64 - _FEATURE_BITS
        pad = max(kernel.lengths) + kernel.max_gaps
        codes = np.pad(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), pad)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes) + pad
        starts = ends - sizes
        pos_hashes = [
            hash_integers(codes + (pos << 21)) for pos in range(max(kernel.lengths))
        ]

        def lookup_weights(hashes: np.ndarray) -> np.ndarray:
            # Indices are always in range; "wrap" is used because it has the cheapest bounds check.
            return weights.take((hashes >> shift).view(np.int64), mode="wrap")

        opening, closing = np.zeros((2, len(starts)))
        for length, gaps in itertools.product(
            kernel.lengths, range(kernel.max_gaps + 1)
        ):
            span = length + gaps
            gap_weight = kernel.decay**gaps
            num_windows, heads, tails = (
                len(codes) - span + 1,
                starts - 1,
                ends - span + 1,
            )
            start_hash, end_hash = hash_integers(
                np.array([ord("^"), ord("$") + ((length - 1) << 21)])
            )
            boundaries = np.array([heads, tails])
            marker_deltas = np.array(
                [
                    start_hash - pos_hashes[0][heads],
                    end_hash - pos_hashes[length - 1][ends],
                ]
            )
            endpoint_hashes = (
                pos_hashes[0][:num_windows] + pos_hashes[length - 1][span - 1 :]
            )
            interior_sums = np.zeros(num_windows, np.float32)
            boundary_sums = np.zeros(boundaries.shape, np.float32)
            for offsets in itertools.combinations(range(1, span - 1), length - 2):
                hashes = sum(
                    (
                        pos_hashes[n][offset:][:num_windows]
                        for n, offset in enumerate(offsets, 1)
                    ),
                    endpoint_hashes,
                )
                boundary_sums += lookup_weights(hashes.take(boundaries) + marker_deltas)
                interior_sums += lookup_weights(hashes)
            cumulative = np.cumsum(interior_sums, dtype=np.float64)
            opening += gap_weight * (boundary_sums[0] - cumulative[heads])
            closing += gap_weight * (boundary_sums[1] + cumulative[tails - 1])
        return SpanPrefixSums(starts, ends, opening, closing)

    def ceilings(self, prefix_sums: SpanPrefixSums) -> np.ndarray:
        """Return an upper bound on each word's margin, or infinity for very short words."""
        num_chars = prefix_sums.ends - prefix_sums.starts
        min_norms, max_norms = self._norms(num_chars.max(initial=0))
        total = prefix_sums.opening + prefix_sums.closing + _ROUNDING_TOLERANCE
        upper_bounds = (
            total / np.where(total > 0, min_norms[num_chars], max_norms[num_chars])
            + self.bias
        )
        return np.where(np.isnan(upper_bounds), np.inf, upper_bounds)

    def suspect_runs(
        self,
        words: Sequence[str],
        max_span_words: np.ndarray,
        weights: np.ndarray,
        longest: int,
        prefix_sums: SpanPrefixSums | None = None,
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, stop)`` for each word span whose concatenation may have a positive margin.

        A span has between two and ``max_span_words[start]`` words, and at most ``longest``
        characters. Its norm is smallest when no subsequence repeats, which gives an upper bound on
        its margin, so there are no false negatives. ``prefix_sums`` is computed with
        :meth:`run_sums` if not provided.
        """
        starts, ends, opening, closing = prefix_sums or self.run_sums(words, weights)
        min_norms, _ = self._norms(longest)
        thresholds = np.where(
            np.isnan(min_norms), -np.inf, -self.bias * min_norms - _ROUNDING_TOLERANCE
        )
        thresholds = np.append(thresholds, np.inf)
        for offset in range(1, min(longest, len(words))):
            num_chars = ends[offset:] - starts[:-offset]
            in_bounds = max_span_words[:-offset] > offset
            if not (in_bounds & (num_chars <= longest)).any():
                break
            meets_threshold = opening[:-offset] + closing[offset:] >= thresholds.take(
                num_chars, mode="clip"
            )
            span_starts = np.flatnonzero(in_bounds & meets_threshold)
            yield from zip(span_starts.tolist(), (span_starts + offset + 1).tolist())

    def _norms(self, longest: int) -> np.ndarray:
        """Return the min (all subsequences distinct) and max (all equal) norms by word length."""
        kernel = self.kernel
        num_chars = np.arange(longest + 1)
        sum_squares = 0
        total = 0
        for length, gaps in itertools.product(
            kernel.lengths, range(kernel.max_gaps + 1)
        ):
            counts = np.maximum(num_chars + 3 - length - gaps, 0) * math.comb(
                length + gaps - 2, gaps
            )
            sum_squares += counts * kernel.decay ** (2 * gaps)
            total += counts * kernel.decay**gaps
        # The prefix sums omit subsequences that contain both boundary markers, so they give no
        # valid bound for words short enough to have one.
        is_short = num_chars + 2 <= max(kernel.lengths) + kernel.max_gaps
        return np.where(is_short, np.nan, [np.sqrt(sum_squares), total])


def fit_kernel_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    signs: np.ndarray,
    costs: np.ndarray,
) -> KernelSVM:
    """Fit an SVM with squared hinge loss in the subspace spanned by the landmarks.

    Whitening a word's kernel values with the landmark kernel matrix gives its Nyström features.
    The bias is fixed at -1 so that a word unlike any training example lies on the negative margin.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    is_stable = eigenvalues > 1e-6
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    features = kernel.matrix(words, landmarks) @ whitening
    solution = _minimize_squared_hinge(features, signs, costs, bias=-1.0)
    return KernelSVM(kernel, tuple(landmarks), whitening @ solution, -1.0)


def _minimize_squared_hinge(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray, bias: float
) -> np.ndarray:
    """Solve the primal with Newton's method, using least squares on the margin violators."""

    def hinge(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (features @ weights + bias), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge(weights) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        active = hinge(weights) > 0
        weighted = features[active].T * costs[active]
        hessian = weighted @ features[active] + np.eye(len(weights))
        newton_point = np.linalg.solve(hessian, weighted @ (signs[active] - bias))
        best = min(
            (
                weights + (newton_point - weights) / 2**halvings
                for halvings in range(12)
            ),
            key=loss,
        )
        if loss(best) >= loss(weights) * (1 - 1e-4):
            return best
        weights = best


def _split_into_batches(words: Sequence[str], batch_size: int) -> list[Sequence[str]]:
    return [
        words[start : start + batch_size] for start in range(0, len(words), batch_size)
    ]
