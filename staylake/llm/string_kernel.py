"""An SVM word classifier using a subsequence kernel and the Nystroem approximation.

The kernel (Lodhi et al., "Text Classification using String Kernels", JMLR 2002) compares two words
by their common subsequences, each down-weighted by the number of characters it skips. This makes
it robust to character insertions. The SVM is trained in the space spanned by a few hundred
landmark words (Williams and Seeger, NIPS 2000). The landmarks are then collapsed into one weight
per subsequence, so the cost of scoring a word is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from staylake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    batch_slices,
    ranges,
    run_starts,
)

_MAX_CHARS_PER_BATCH = 4096
_FEATURE_BITS, _GAP_BITS = 22, 4
_NEWTON_STEPS = 12


class SparseFeatures(NamedTuple):
    """Sparse vectors in coordinate (COO) format: word index, subsequence hash and value."""

    words: np.ndarray
    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' subsequence counts, including word boundary markers.

    A subsequence has one of the ``lengths`` and skips at most ``max_gaps`` characters, each of
    which multiplies its count by ``decay``.
    """

    lengths: tuple[int, ...] = (3, 4, 5)
    max_gaps: int = 2
    decay: float = 0.5

    def features(self, words: Sequence[str]) -> SparseFeatures:
        """Return L2-normalized feature vectors whose dot products are the kernel values."""
        offsets = sizes_to_offsets([len(word) + 2 for word in words])
        word_indices = offsets_to_parent_indices(offsets)
        chars_left = offsets[1:][word_indices] - np.arange(len(word_indices))
        padded = "".join(f"<{word}>" for word in words) + " " * (
            max(self.lengths) + self.max_gaps
        )
        char_hashes = mix64(
            np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        )

        # Pack word index, subsequence hash and gap count into one integer so a sort groups duplicates.
        packed = []
        word_bits = word_indices << (_FEATURE_BITS + _GAP_BITS)
        for hashes, span, gaps in self._subsequences(
            char_hashes, char_hashes[: len(word_indices)], 1, 0
        ):
            keys = (hashes >> (64 - _FEATURE_BITS) << _GAP_BITS).view(np.int64)
            packed.append((word_bits | keys | gaps)[chars_left >= span])
        packed = np.sort(np.concatenate(packed))
        counts = (self.decay ** np.arange(self.max_gaps + 1)).take(
            packed & (1 << _GAP_BITS) - 1
        )
        packed >>= _GAP_BITS
        group_starts = run_starts(packed)
        packed = packed[group_starts]
        values = np.add.reduceat(counts, group_starts)
        word_indices = packed >> _FEATURE_BITS
        values /= np.sqrt(np.bincount(word_indices, values * values)).take(word_indices)
        return SparseFeatures(word_indices, packed & (1 << _FEATURE_BITS) - 1, values)

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_features = self.features(landmarks)
        order = np.argsort(landmark_features.keys)
        landmark_features = SparseFeatures(
            *(column[order] for column in landmark_features)
        )
        matrix = np.zeros((len(words), len(landmarks)), np.float32)
        for batch in _word_batch_slices(words):
            word_features = self.features(words[batch])
            starts = np.searchsorted(landmark_features.keys, word_features.keys)
            counts = (
                np.searchsorted(landmark_features.keys, word_features.keys, "right")
                - starts
            )
            matches = ranges(starts, counts)
            cells = (
                word_features.words.repeat(counts) * len(landmarks)
                + landmark_features.words[matches]
            )
            products = (
                word_features.values.repeat(counts) * landmark_features.values[matches]
            )
            matrix[batch].flat = np.bincount(cells, products, matrix[batch].size)
        return matrix

    def _subsequences(
        self, char_hashes: np.ndarray, hashes: np.ndarray, length: int, gaps: int
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield (hashes by start position, span, gap count) for each gap pattern."""
        if length in self.lengths:
            yield hashes, length + gaps, gaps
        if length < max(self.lengths):
            mixed = hashes * GOLDEN_GAMMA
            for total_gaps in range(gaps, self.max_gaps + 1):
                extended = mixed ^ char_hashes[length + total_gaps :][: len(hashes)]
                yield from self._subsequences(
                    char_hashes, extended, length + 1, total_gaps
                )


@dataclass(frozen=True, eq=False)
class WordSvm:
    """A trained SVM. The margin is near 1 for positive words and at most -1 for negative words."""

    kernel: SubsequenceKernel
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: Sequence[str],
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> WordSvm:
        """Minimize the squared hinge loss. Each cost is a word's label (+1 or -1) times its weight.

        With no landmarks, every word is classified as negative.
        """
        if not landmarks:
            return cls(kernel, np.zeros(0, np.int32), np.zeros(0), -1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        is_significant = eigenvalues > 1e-3
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        samples = np.ones((len(words), whitening.shape[1] + 1), np.float32)
        np.matmul(kernel.matrix(words, landmarks), whitening, out=samples[:, :-1])
        coef = _fit_squared_hinge(samples, costs.astype(np.float32))

        landmark_features = kernel.features(landmarks)
        keys, inverse = np.unique(landmark_features.keys, return_inverse=True)
        weights = np.bincount(
            inverse,
            landmark_features.values * (whitening @ coef[:-1])[landmark_features.words],
        )
        return cls(
            kernel, keys.astype(np.int32), weights.astype(np.float32), float(coef[-1])
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision function value for each word."""
        margins = np.full(len(words), self.bias)
        for batch in _word_batch_slices(words):
            word_indices, keys, values = self.kernel.features(words[batch])
            terms = values * _weight_table(self).take(keys)
            margins[batch] += np.bincount(word_indices, terms, batch.stop - batch.start)
        return margins


@lru_cache(maxsize=1)
def _weight_table(svm: WordSvm) -> np.ndarray:
    """Build a dense weight lookup table. It is mostly zeros, so it isn't sent to the executors."""
    table = np.zeros(1 << _FEATURE_BITS, np.float32)
    table[svm.keys] = svm.weights
    return table


def _word_batch_slices(words: Sequence[str]) -> Iterator[slice]:
    return batch_slices(np.fromiter(map(len, words), int) + 2, _MAX_CHARS_PER_BATCH)


def _fit_squared_hinge(samples: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Solve the primal with Newton's method: iterated ridge regression on the margin violators."""
    labels = np.sign(costs)
    scales = np.sqrt(np.abs(costs))

    def loss(weights: np.ndarray) -> float:
        slack = scales * np.maximum(1 - labels * (samples @ weights), 0)
        return weights @ weights + slack @ slack

    coef = np.zeros(samples.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        violates_margin = labels * (samples @ coef) < 1
        scaled = samples[violates_margin]
        scaled *= scales[violates_margin, None]
        hessian = scaled.T @ scaled + np.eye(len(coef), dtype=np.float32)
        step = (
            np.linalg.solve(hessian, scaled.T @ (labels * scales)[violates_margin])
            - coef
        )
        next_coef = min((coef + step / 2**halvings for halvings in range(4)), key=loss)
        if loss(next_coef) > 0.999 * loss(coef):
            break
        coef = next_coef
    return coef
