"""Anchors (minimizers): hashes shared by identical byte windows, and usually by adjacent ones.

A window's anchor is the minimum hash of its half-length substrings (winnowing; Schleimer, Wilkerson
and Aiken, 2003). It depends only on the window's contents, so matching can be partitioned by anchor
without missing a match. A run of windows with the same anchor is shuffled as a single text span.
"""

import numpy as np

from casemart.llm.batches import concat_ranges, mix64

RUN = np.dtype([("anchor", "<u8"), ("start", "<i8"), ("count", "<i8")])
"""A run of `count` consecutive windows beginning at byte offset `start`."""

LONGEST_RUN = 128
WINDOWS_AT_A_TIME = 1 << 15


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return runs covering every `width`-byte window inside each text delimited by `offsets`."""
    ngram_size = max(8, width // 2)
    text_starts = offsets[:-1]
    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    bounds = np.union1d(text_starts, start_limits)
    run_chunks = [np.empty(0, RUN)]
    for base in range(0, len(data) - width + 1, WINDOWS_AT_A_TIME):
        chunk = data[base : base + WINDOWS_AT_A_TIME + width - 1]
        anchors = _sliding_minimum(
            _sliding_hashes(chunk, ngram_size), width - ngram_size + 1
        )
        is_start = np.ones(len(anchors), bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_start[1:])
        is_start[::LONGEST_RUN] = True
        is_start[
            bounds[slice(*np.searchsorted(bounds, [base, base + len(is_start)]))] - base
        ] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(is_start))
        runs = make_runs(mix64(anchors[starts]), base + starts, counts)
        run_chunks.append(
            runs[
                runs["start"] < start_limits[find_text_indices(offsets, runs["start"])]
            ]
        )
    return np.concatenate(run_chunks)


def make_runs(
    anchors: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    runs = np.empty(len(starts), RUN)
    runs["anchor"], runs["start"], runs["count"] = anchors, starts, counts
    return runs


def get_window_starts(runs: np.ndarray) -> np.ndarray:
    return concat_ranges(runs["start"], runs["count"])


def find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for shift in (*range(0, width - 8, 8), width - 8):
        hashes = mix64(hashes ^ _sliding_uint64_view(data)[starts + shift])
    return hashes


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _sliding_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(_sliding_uint64_view(data).copy())
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * covered) + hashes[step:]
        )
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
