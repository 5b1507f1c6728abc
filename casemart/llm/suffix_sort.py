"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), to a fixed depth.

Multikey quicksort orders the suffixes by their first few bytes. It is slow on long common
prefixes, so the remaining ties are resolved with a blind trie. Both steps are vectorized across
all unsorted groups. A suffix's rank is the number of suffixes known to sort before it, so members
of a group share a rank, and splitting a group never decreases a rank.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from casemart.llm.batches import find_run_starts

KEY_BYTES = 8
SHALLOW_DEPTH = 16


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, buckets: np.ndarray
) -> np.ndarray:
    """Rank suffixes by bucket, then by their first `depth` bytes. Ties share a rank.

    Requires ascending `buckets`, `depth >= KEY_BYTES`, and at least `depth` bytes in each suffix.
    """
    bucket_starts = find_run_starts(buckets)
    ranks = np.repeat(bucket_starts, np.diff(bucket_starts, append=len(starts)))
    if len(starts):
        shallow_depth = min(SHALLOW_DEPTH, depth - depth % KEY_BYTES)
        tied = _multikey_quicksort(data, starts, ranks, shallow_depth)
        if depth > shallow_depth:
            tail_windows = sliding_window_view(data, depth - shallow_depth)
            _blind_trie_sort(tail_windows, starts + shallow_depth, ranks, tied)
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine `ranks` in place by the first `depth` bytes and return the indices of tied suffixes.

    Each group is partitioned three ways around a random pivot. The lower and upper partitions are
    split again on the same key, while the equal partition advances to the next key.
    """
    key_view = np.ndarray(len(data) - KEY_BYTES + 1, ">u8", data, strides=1)
    pivots = np.empty(len(starts), np.uint64)
    active = np.random.default_rng(0).permutation(len(starts))
    for offset in range(0, depth, KEY_BYTES):
        keys = key_view[starts[active] + offset].astype(np.uint64)
        group = ranks[active]
        tied = [active[:0]]
        while len(active):
            pivots[group] = keys
            pivot = pivots.take(group)
            side = (keys >= pivot).view(np.int8) + (keys > pivot)
            partition = 3 * group + side
            sizes = np.bincount(partition)
            group += sizes.take(3 * group) * (side > 0) + sizes.take(3 * group + 1) * (
                side > 1
            )
            ranks[active] = group
            unsorted = sizes.take(partition) > 1
            tied.append(active[unsorted & (side == 1)])
            pending = np.flatnonzero(unsorted & (side != 1))
            active = active.take(pending)
            keys = keys.take(pending)
            group = group.take(pending)
        active = np.concatenate(tied)
    return active


def _blind_trie_sort(
    tail_windows: np.ndarray, starts: np.ndarray, ranks: np.ndarray, active: np.ndarray
) -> None:
    """Refine the ranks of tied suffixes in place, using the leaf order of one blind trie per group.

    A blind trie stores only each node's branching depth and each branch's byte. It is built one
    path at a time. One suffix per subtree becomes a leaf, and a single comparison finds the depth
    and byte at which each other suffix diverges from it. Suffixes that diverge on the same branch
    form a subtree for the next iteration, and those that never diverge are equal to the leaf.
    """
    length = tail_windows.shape[1]
    leaves = np.empty(len(starts), np.int64)
    while len(active):
        group = ranks[active]
        rows = np.arange(len(active))
        tails = tail_windows[starts[active]]
        leaves[group] = rows
        leaf_tails = tails.take(leaves.take(group), axis=0)
        depth = (tails != leaf_tails).argmax(axis=1)
        byte = tails[rows, depth]
        leaf_byte = leaf_tails[rows, depth]

        # Sort order: left branches top-down, then the leaf, then right branches bottom-up.
        position = np.select(
            [byte < leaf_byte, byte > leaf_byte], [depth, 2 * length - depth], length
        )
        branch_key = (group * (2 * length + 1) + position) * 256 + byte
        order = np.argsort(branch_key)
        active = active[order]
        diverges = (byte != leaf_byte)[order]
        group_start, _ = _runs(group[order])
        branch_start, branch_size = _runs(branch_key[order])
        ranks[active] += branch_start - group_start
        active = active[diverges & (branch_size > 1)]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of the run of equal values containing each element."""
    run_starts = find_run_starts(values)
    sizes = np.diff(run_starts, append=len(values))
    return np.repeat(run_starts, sizes), np.repeat(sizes, sizes)
