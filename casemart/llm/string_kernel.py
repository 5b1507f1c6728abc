"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM on Nystroem landmarks.

Two words are similar if they share three-character subsequences, whose weight decays with each
skipped character. A word with an inserted letter therefore stays close to the original. The kernel
between two sentences is the sum over their word pairs, so a sentence's score is a sum of word
scores, and each distinct word needs to be compared with the landmarks only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from casemart.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    slice_by_weight,
)

GAP_DECAY = 0.6
MAX_GAPS = 2

# Raising the normalised kernel to this power keeps it a valid kernel and dampens chance overlaps.
KERNEL_DEGREE = 3
CHARS_PER_BATCH = 1 << 13
CELLS_PER_BATCH = 1 << 23


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, features, weights = _vectorize_words(self.words)
        order = np.argsort(features, kind="stable")
        self.owners = word_ids[order]
        self.weights = weights[order]
        run_starts = find_run_starts(features[order])
        self.features = pd.Index(features[order][run_starts])
        # Unknown features get index -1, which selects the empty posting list at the end.
        self.firsts = np.append(run_starts, len(order))
        self.sizes = np.diff(self.firsts, append=len(order))

    def kernel_rows(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in batches of rows."""
        n_landmarks = len(self.words)
        yield np.empty((0, n_landmarks), np.float32)
        batch_chars = min(CHARS_PER_BATCH, CELLS_PER_BATCH // max(1, n_landmarks))
        for batch in slice_by_weight(
            np.fromiter(map(len, words), np.int64) + 2, batch_chars
        ):
            word_ids, features, weights = _vectorize_words(words[batch])
            feature_ids = self.features.get_indexer(features)
            sizes = self.sizes.take(feature_ids)
            postings = concat_ranges(self.firsts.take(feature_ids), sizes)
            cells = np.repeat(word_ids * n_landmarks, sizes) + self.owners.take(
                postings
            )
            products = np.repeat(weights, sizes) * self.weights.take(postings)
            shape = (batch.stop - batch.start, n_landmarks)
            cosines = np.bincount(cells, products, shape[0] * shape[1]).astype(
                np.float32
            )
            yield (cosines ** (KERNEL_DEGREE - 1) * cosines).reshape(shape)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate(list(self.kernel_rows(words)))


@dataclass(frozen=True)
class KernelSvm:
    """Kernel SVM whose margin for a sentence is `bias` plus the sum of its word scores."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        batches = self.landmarks.kernel_rows(words)
        return np.concatenate(
            [(kernel * self.coefficients).sum(axis=1) for kernel in batches]
        )


def fit_kernel_svm(
    sentences: Sequence[Sequence[str]],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Landmarks,
    pool_ids: np.ndarray,
) -> KernelSvm:
    """Fit an SVM on non-empty sentences, weighting each one's squared hinge loss by `costs`.

    Whitening kernel values by the landmarks' own kernel matrix gives the Nystroem features. A
    linear SVM on these features equals the kernel SVM restricted to the span of the landmarks.

    `pool_ids` assigns each landmark word to a pool, in ascending order from 0. Each pool acts as a
    single landmark (a sentence of its words), so adding words need not add features.
    """
    if not landmarks.words:
        return KernelSvm(landmarks, np.empty(0, np.float32), -1.0)
    pool_starts = find_run_starts(pool_ids)

    def compute_pooled_kernel(words: Sequence[str]) -> np.ndarray:
        batches = landmarks.kernel_rows(words)
        return np.concatenate(
            [np.add.reduceat(kernel, pool_starts, axis=1) for kernel in batches]
        )

    eigvals, eigvecs = np.linalg.eigh(
        np.add.reduceat(compute_pooled_kernel(landmarks.words), pool_starts)
    )
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])

    word_ids, words = pd.factorize(
        np.array([word for sentence in sentences for word in sentence], object)
    )
    word_kernel = compute_pooled_kernel(words.tolist())
    offsets = lengths_to_offsets(np.fromiter(map(len, sentences), np.int64))
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for batch in slice_by_weight(np.diff(offsets), 1 << 12):
        spans = zip(offsets[batch], offsets[batch.start + 1 : batch.stop + 1])
        sums = [word_kernel[word_ids[start:end]].sum(axis=0) for start, end in spans]
        features[batch, :-1] = np.array(sums) @ whitening
    weights = _fit_linear_svm(features, 2.0 * labels - 1, costs)
    coefficients = (whitening @ weights[:-1]).astype(np.float32)
    return KernelSvm(landmarks, coefficients.take(pool_ids), float(weights[-1]))


def _fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM in the primal using Newton's method (Chapelle, 2007)."""

    def compute_slacks(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - signs * (features @ weights.astype(features.dtype)))

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ compute_slacks(weights) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        is_support = compute_slacks(weights) > 0
        scaled = features[is_support]
        scaled *= np.sqrt(costs[is_support, None])
        rhs = scaled.T @ (np.sqrt(costs) * signs)[is_support].astype(features.dtype)
        step = np.linalg.solve(np.eye(len(weights)) + scaled.T @ scaled, rhs) - weights
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - new_loss <= 1e-4 * prev_loss:
            return weights


def _vectorize_words(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode space-padded words as sparse unit vectors: (word index, subsequence hash, weight)."""
    chars = to_code_points("".join(f" {word} " for word in words)).astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), np.int64) + 2
    )
    entries = []
    for second, third in combinations(range(1, MAX_GAPS + 3), 2):
        pos = np.flatnonzero(word_ids[:-third] == word_ids[third:])
        feature = (
            mix64(chars[pos] << 42 | chars[pos + second] << 21 | chars[pos + third])
            >> 24
        )
        entries.append(
            (word_ids[pos] << 40 | feature.view(np.int64)) << 3 | (third - 2)
        )
    entries = np.sort(np.concatenate(entries))
    run_starts = find_run_starts(entries >> 3)
    weights = np.add.reduceat((GAP_DECAY ** np.arange(8)).take(entries & 7), run_starts)
    word_ids = entries[run_starts] >> 43
    features = entries[run_starts] >> 3 & (1 << 40) - 1
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights**2)).take(word_ids),
    )
