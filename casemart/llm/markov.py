"""Smoothed variable-order Markov models over the bytes of short strings.

A byte's probability given a context is estimated from counts and smoothed towards its probability
given the next shorter context, so predictions rely on the longest context with enough observations.
Counts are stored in a fixed-size hash table, so a model can be trained on any number of strings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from casemart.llm.batches import to_flat_bytes, concat_ranges, mix64

MAX_ORDER = 4
N_BUCKETS = 1 << 21
SMOOTHING = 8.0

# Sentinel outside the byte range that marks the start and end of every string.
BOUNDARY_SYMBOL = 256


def count_ngrams(strings: pa.Array) -> np.ndarray:
    """Return a table of hashed n-gram counts. Tables from separate batches can be summed."""
    buckets = [
        bucket
        for pair in _iter_ngram_buckets(*to_flat_bytes(strings))
        for bucket in pair
    ]
    return np.bincount(np.concatenate(buckets), minlength=N_BUCKETS)


def log_likelihood_ratio(
    strings: pa.Array, counts_a: np.ndarray, counts_b: np.ndarray
) -> np.ndarray:
    """Return each string's log-likelihood ratio of `counts_a` to `counts_b`, in nats per symbol."""
    data, offsets = to_flat_bytes(strings)
    probs = [1 / (BOUNDARY_SYMBOL + 1)] * 2
    for context_buckets, ngram_buckets in _iter_ngram_buckets(data, offsets):
        for i, counts in enumerate((counts_a, counts_b)):
            context_counts = counts.take(context_buckets)
            ngram_counts = np.minimum(counts.take(ngram_buckets), context_counts)
            probs[i] = (ngram_counts + SMOOTHING * probs[i]) / (
                context_counts + SMOOTHING
            )
    string_starts = offsets[:-1] + np.arange(len(strings))
    return np.add.reduceat(np.log(probs[0] / probs[1]), string_starts) / (
        np.diff(offsets) + 1
    )


def _iter_ngram_buckets(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 0, yield the hash buckets of every symbol's context and full n-gram."""
    symbols = np.insert(data.astype(np.uint64), offsets[1:], BOUNDARY_SYMBOL)
    positions = concat_ranges(
        np.zeros(len(offsets) - 1, np.int64), np.diff(offsets) + 1
    )
    context_hashes = np.ones(len(symbols), np.uint64)
    for order in range(MAX_ORDER + 1):
        ngram_hashes = mix64(~context_hashes - symbols)
        yield (context_hashes % N_BUCKETS).view(np.int64), (
            ngram_hashes % N_BUCKETS
        ).view(np.int64)
        context_hashes = mix64(
            context_hashes
            + np.where(positions > order, np.roll(symbols, order + 1), BOUNDARY_SYMBOL)
        )
