"""Sorted-neighbourhood candidate search: find the targets adjacent to each probe in MinHash order.

Every set has an entry in every sort order, so one row per entry would be many times the input size.
Instead, each task sorts the entries for a chunk of sets, splits them into ranges, and shuffles each
range as one compressed payload. The payload also includes the chunk's nearest target on either side
of the range, so a probe's neighbours do not depend on the range boundaries.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from casemart.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from casemart.runtime import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS_PER_PASS = 32

# Sets are compared only if they share a MinHash prefix of at least this length.
BRANCH_LENGTH = 2

# How much a task holds in memory: a chunk of sets, a range of one sort order, or a block of probes.
SLAB_BYTES = 16 * 1024 * 1024
RANGE_BYTES = 8 * 1024 * 1024
SETS_PER_BLOCK = 32_768

SAMPLED_SETS_PER_RANGE = 32

# At or above this target-to-probe ratio, most targets have no adjacent probe and can be pruned.
SPARSE_RATIO = 8

NO_TARGET = -1
FLANKS = np.dtype([("number", "i8"), ("agreement", "i4"), ("sides", "i8", 2)])


def build_set_sketches(sets: DataFrame) -> DataFrame:
    """Materialize the sets with their `size`, parity sketch (`bits`) and tiebreaker (`number`).

    The 64-bit sketch is shuffled in place of the tokens, each of which flips one bit. The Hamming
    distance between two sketches is a lower bound on the number of differing tokens, so it prunes
    most pairs with no false negatives. The numbering keeps identical sets adjacent.
    """
    parity = (
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63)))"
    )
    sketches = sets.withColumns({"size": array_size("tokens"), "bits": expr(parity)})
    ordered = sketches.orderBy("bits", xxhash64("tokens"), "set_id")
    return materialize(ordered.withColumn("number", monotonically_increasing_id()))


def find_neighbour_candidates(
    probes: DataFrame, targets: DataFrame, threshold: float, key_length: int, seed: int
) -> DataFrame:
    """Return each probe's `number`, adjacent `candidates` and longest prefix match per sort order.

    Both DataFrames must come from the same `build_set_sketches` result. Probes are broadcast if
    they are sparse relative to the targets and their measured size is within the broadcast limit.
    Each chunk then shuffles only the targets that are adjacent to a probe.
    """
    spark = probes.sparkSession
    orders = _MinHashOrders(key_length, seed)
    columns = ["number", "is_probe", "size", "bits", "tokens"]
    sets = targets.select(columns).union(probes.select(columns))
    totals = sets.agg(
        count_if("is_probe"),
        count_if(~col("is_probe")),
        zeroifnull(F.sum(when(col("is_probe"), col("size")))),
    )
    probe_count, target_count, probe_token_count = totals.first()
    bounds = _sample_range_bounds(sets, probe_count + target_count, orders)

    max_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    probe_bytes = (
        8 * probe_token_count + probe_count * ORDERS_PER_PASS * orders.entry.itemsize
    )
    should_broadcast = (
        0 < probe_count * SPARSE_RATIO <= target_count and probe_bytes <= max_bytes
    )
    broadcast_probes = (
        list(orders.sort(probes.select(columns).toArrow()))
        if should_broadcast
        else None
    )

    def emit_range_payloads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            for order_idx, entries in enumerate(orders.sort(chunk)):
                if broadcast_probes:
                    entries = _prune_distant_targets(
                        entries, broadcast_probes[order_idx]
                    )
                payloads = [
                    _compress_records(part)
                    for part in _split_into_ranges(entries, bounds[order_idx])
                ]
                range_ids = (
                    np.arange(len(payloads), dtype=np.int64) * ORDERS_PER_PASS
                    + order_idx
                )
                yield pa.record_batch({"place": range_ids, "parcel": payloads})

    def search_range(received: pa.Table) -> pa.Table:
        matches = _match_adjacent_targets(
            _sort_entries(_decompress_records(received, orders.entry)), threshold
        )
        matches = matches.take(np.argsort(matches["number"]))
        block_ids, starts = np.unique(
            matches["number"] // SETS_PER_BLOCK, return_index=True
        )
        payloads = [
            _compress_records(matches[start:end])
            for start, end in pairwise([*starts, len(matches)])
        ]
        return pa.table({"place": block_ids, "parcel": pa.array(payloads, pa.binary())})

    payload_schema = "place long, parcel binary"
    by_range = sets.mapInArrow(emit_range_payloads, payload_schema).groupBy("place")
    by_block = by_range.applyInArrow(search_range, payload_schema).groupBy("place")
    output_schema = "number long, candidates array<long>, agreements array<int>"
    return materialize(by_block.applyInArrow(_aggregate_per_probe, output_schema))


@dataclass(frozen=True)
class _MinHashOrders:
    """The sort orders for one pass, each keyed by `key_length` MinHash values."""

    key_length: int
    seed: int

    @property
    def entry(self) -> np.dtype:
        """The dtype of a set's entry in one sort order. Sorts bytewise by key, then by number."""
        sketch_fields = [
            ("number", ">i8"),
            ("bits", "u8"),
            ("size", "i4"),
            ("is_probe", "?"),
        ]
        return np.dtype([("key", "u1", self.key_length), *sketch_fields])

    def sort(self, sets: pa.Table) -> Iterator[np.ndarray]:
        """Yield the sorted entries of `sets` for each sort order."""
        shape = (ORDERS_PER_PASS, self.key_length)
        random_ints = np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        )
        tokens = sets["tokens"].combine_chunks().flatten().to_numpy().view(np.uint64)
        entries = np.empty(len(sets), self.entry)
        for name in self.entry.names[1:]:
            entries[name] = sets[name].to_numpy()
        starts = np.cumsum(entries["size"]) - entries["size"]
        hashes = np.empty_like(tokens)
        for multipliers in random_ints | 1:
            for hash_idx, multiplier in enumerate(multipliers):
                np.multiply(tokens, multiplier, out=hashes)
                # The high bits of a minimum are mostly zero, so use the uniform middle bits.
                entries["key"][:, hash_idx] = (
                    np.minimum.reduceat(hashes, starts) >> 24 & 63
                )
            yield _sort_entries(entries)


def _sample_range_bounds(
    sets: DataFrame, set_count: int, orders: _MinHashOrders
) -> list[np.ndarray]:
    """Sample boundaries that split each sort order evenly, even within a run of equal keys."""
    n_ranges = math.ceil(set_count * orders.entry.itemsize / RANGE_BYTES)
    if n_ranges <= 1:
        return [np.empty(0, orders.entry)] * ORDERS_PER_PASS
    fraction = min(1.0, n_ranges * SAMPLED_SETS_PER_RANGE / set_count)
    sample = sets.sample(fraction, orders.seed).toArrow()
    bound_indices = np.arange(1, n_ranges) * len(sample) // n_ranges
    return [entries.take(bound_indices) for entries in orders.sort(sample)]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= SLAB_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _prune_distant_targets(entries: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Drop targets that are not the nearest preceding or following target of any of `probes`."""
    target_indices = np.flatnonzero(~entries["is_probe"])
    has_probe = np.zeros(len(target_indices) + 1, bool)
    has_probe[
        np.searchsorted(_as_bytes(entries)[target_indices], _as_bytes(probes))
    ] = True
    keep_mask = entries["is_probe"].copy()
    keep_mask[target_indices] = has_probe[:-1] | has_probe[1:]
    return entries.compress(keep_mask)


def _split_into_ranges(entries: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the entries in each range, plus the nearest target on either side of it."""
    target_indices = np.flatnonzero(~entries["is_probe"])
    offsets = [0, *np.searchsorted(_as_bytes(entries), _as_bytes(bounds)), len(entries)]
    for start, end in pairwise(offsets):
        first, last = np.searchsorted(target_indices, [start, end])
        yield entries.take(
            np.r_[target_indices[:first][-1:], start:end, target_indices[last:][:1]]
        )


def _match_adjacent_targets(entries: np.ndarray, threshold: float) -> np.ndarray:
    """Find the targets adjacent to each probe whose Jaccard similarity may reach `threshold`.

    `agreement` is the longest common prefix length with either target, floored at `BRANCH_LENGTH`.
    """
    is_probe = entries["is_probe"]
    probes = entries.compress(is_probe)
    targets = entries.compress(~is_probe)
    next_target_idx = np.flatnonzero(is_probe) - np.arange(len(probes))
    matches = np.empty(len(probes), FLANKS)
    matches["number"] = probes["number"]
    matches["agreement"], matches["sides"] = BRANCH_LENGTH, NO_TARGET
    for side, target_idx in enumerate([next_target_idx - 1, next_target_idx]):
        rows = np.flatnonzero((target_idx >= 0) & (target_idx < len(targets)))
        probe = probes.take(rows)
        target = targets.take(target_idx[rows])
        prefix_len = np.logical_and.accumulate(
            probe["key"] == target["key"], axis=1
        ).sum(axis=1)
        matches["agreement"][rows] = np.maximum(matches["agreement"][rows], prefix_len)
        sizes = probe["size"] + target["size"]
        hamming = np.bitwise_count(probe["bits"] ^ target["bits"])
        is_candidate = (prefix_len >= BRANCH_LENGTH) & (
            (sizes - hamming) / (sizes + hamming) >= threshold
        )
        matches["sides"][rows, side] = np.where(
            is_candidate, target["number"], NO_TARGET
        )
    return matches


def _aggregate_per_probe(received: pa.Table) -> pa.Table:
    """Aggregate a block into one row per probe. Expects one record per probe per sort order."""
    matches = _decompress_records(received, FLANKS)
    matches = matches.take(np.argsort(matches["number"], kind="stable")).reshape(
        -1, ORDERS_PER_PASS
    )
    neighbours = np.sort(matches["sides"].reshape(len(matches), -1))
    is_new = np.diff(neighbours, prepend=NO_TARGET) > 0
    candidates = pa.ListArray.from_arrays(
        np.r_[0, is_new.sum(axis=1).cumsum()], neighbours[is_new]
    )
    offsets = np.arange(len(matches) + 1) * ORDERS_PER_PASS
    prefix_lengths = pa.ListArray.from_arrays(
        offsets, np.sort(matches["agreement"]).ravel()
    )
    probe_ids = matches["number"][:, 0].copy()
    return pa.table(
        {"number": probe_ids, "candidates": candidates, "agreements": prefix_lengths}
    )


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(f"S{records.itemsize}")


def _sort_entries(entries: np.ndarray) -> np.ndarray:
    return np.sort(_as_bytes(entries), kind="stable").view(entries.dtype)


def _compress_records(records: np.ndarray) -> bytes:
    """Compress records with zstd, transposing them into byte planes to group similar bytes."""
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()
    return len(planes).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_records(received: pa.Table, dtype: np.dtype) -> np.ndarray:
    payloads = received["parcel"].to_pylist()
    buffers = (
        pa.decompress(payload[4:], int.from_bytes(payload[:4]), "zstd")
        for payload in payloads
    )
    planes = [
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in buffers
    ]
    return np.hstack(planes).T.ravel().view(dtype)
