"""Deduplicate substrings across documents by suffix sorting, keeping the earliest document's copy.

A suffix array of the whole corpus would shuffle many times its size. Instead, suffixes are
partitioned by anchor into buckets (the `shelf` column), and only candidate duplicates are sorted:

1. Documents are partitioned into blocks of several megabytes, which count window runs per anchor.
2. Each bucket aggregates the counts and requests the anchors that occur in multiple documents.
3. The blocks send the text of the requested runs to their buckets.
4. Each bucket sorts its suffixes. Among equal windows, those with the smallest document id are kept.
5. The blocks remove the other windows.

Each block-bucket pair exchanges one row of compressed NumPy records. An anchor with very many runs,
as in boilerplate, is a hot key (`crowded`): a block deduplicates its windows locally and partitions
them by a hash of the whole window. This avoids skew, as no task receives all copies of a passage.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from casemart.llm.anchors import (
    RUN,
    compute_anchor_runs,
    make_runs,
    find_text_indices,
    hash_windows,
    get_window_starts,
)
from casemart.llm.batches import (
    to_binary_array,
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slice_by_weight,
)
from casemart.llm.columns import text_or_empty
from casemart.llm.suffix_sort import KEY_BYTES, rank_suffixes

# The high 32 bits of an anchor are its bucket id, so only the low 32 bits are sent.
ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("runs", "u1"), ("shared", "?")])
ANCHOR_REQUEST_DTYPE = np.dtype([("anchor", "<u4"), ("crowded", "?")])
FRAGMENT_DTYPE = np.dtype(
    [("anchor", "<u4"), ("count", "u1"), ("start", "<u4"), ("doc_id", "<i8")]
)
REMOVAL_DTYPE = np.dtype([("count", "u1"), ("start", "<u4")])

# Run counts are capped here. An anchor that reaches the cap in one block is also a hot key.
MAX_RUN_COUNT = 255
SORT_BATCH_SIZE = 1 << 16
NULL_ID_SENTINEL = np.iinfo(np.int64).max

# A block-to-bucket row compresses well if it represents about this many bytes of the corpus.
BYTES_PER_ROW = 32 << 10
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 16 << 20

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int | None = None,
    crowded_runs: int = 8192,
) -> DataFrame:
    """Remove every `width`-byte window of UTF-8 that also occurs in a document with a smaller id.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, the maximal `removed` byte spans
    (`start`, `end`), and the `kept` bytes. A span boundary may split a character. Other columns are
    ignored. Matches are computed on the original input and never cross documents. `block_bytes`
    (default: `choose_block_size`) and `crowded_runs` affect only partitioning, not the result.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. A null id sorts last.
    """
    if width < KEY_BYTES:
        raise ValueError(f"A window has at least {KEY_BYTES} bytes")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    corpus_bytes = texts.agg(F.sum(octet_length("text") + width)).first()[0] or 1
    search = _DuplicateSearch(
        width,
        math.ceil(corpus_bytes / (block_bytes or choose_block_size(corpus_bytes))),
        crowded_runs,
    )

    def group_by_block() -> GroupedData:
        """Group texts by block, with the same plan each time so Spark shuffles them only once."""
        block_id = pmod(xxhash64("doc_id", "text"), lit(search.n_shelves))
        return texts.withColumn("block", block_id).groupBy("block")

    def apply_per_bucket(step: Callable, messages: DataFrame, schema: str) -> DataFrame:
        return messages.groupBy("shelf").applyInArrow(
            lambda bucket: step(bucket), schema
        )

    def apply_per_block(step: Callable, messages: DataFrame, schema: str) -> DataFrame:
        cogrouped = group_by_block().cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_messages: step(block, block_messages), schema
        )

    key_schema = "shelf long, block long"
    anchor_counts = group_by_block().applyInArrow(
        lambda block: search.tally(block), f"{key_schema}, tallies binary"
    )
    requests = apply_per_bucket(
        search.find_repeated, anchor_counts, f"{key_schema}, wanted binary"
    )
    fragments = apply_per_block(
        search.send,
        requests,
        f"{key_schema}, fragments binary, text binary, held binary",
    )
    removals = apply_per_bucket(
        search.sort_shelf, fragments, "block long, losses binary, held binary"
    )
    return apply_per_block(search.cut, removals, RESULT_SCHEMA)


def choose_block_size(corpus_bytes: int) -> int:
    """Scale the block size with the square root of the corpus size to avoid tiny shuffle rows.

    The maximum suits about 1 GB of memory per task. With more memory, pass a larger `block_bytes`.
    """
    return min(
        max(math.isqrt(corpus_bytes * BYTES_PER_ROW), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )


class _DocumentBlock:
    """Documents concatenated in an order that is deterministic across steps and task retries."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = to_flat_bytes(docs["text"].combine_chunks())

    def owners(self, runs: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(NULL_ID_SENTINEL).to_numpy()[
            find_text_indices(self.offsets, runs["start"])
        ]


@dataclass(frozen=True)
class _DuplicateSearch:
    """The five steps, each applied to one block or one bucket. There are `n_shelves` of each."""

    width: int
    n_shelves: int
    crowded_runs: int

    def tally(self, docs: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs)
        runs = self._runs(block)
        order = np.argsort(runs["anchor"])
        anchors = runs["anchor"][order]
        text_indices = find_text_indices(block.offsets, runs["start"])[order]
        group_starts = find_run_starts(anchors)
        is_shared = np.minimum.reduceat(
            text_indices, group_starts
        ) != np.maximum.reduceat(text_indices, group_starts)
        anchors = anchors[group_starts]
        counts = np.diff(group_starts, append=len(runs))
        anchor_counts = _records(
            ANCHOR_COUNT_DTYPE, anchors, np.minimum(counts, MAX_RUN_COUNT), is_shared
        )
        bucket_ids, row_offsets = _group_by_destination(anchors >> 32)
        block_ids = np.full(len(bucket_ids), block.number)
        return pa.table(
            {
                "shelf": bucket_ids,
                "block": block_ids,
                "tallies": _pack_records(anchor_counts, row_offsets),
            }
        )

    def find_repeated(self, bucket: pa.Table) -> pa.Table:
        anchor_counts = _unpack_records(bucket["tallies"], ANCHOR_COUNT_DTYPE)
        run_counts = np.where(
            anchor_counts["runs"] == MAX_RUN_COUNT,
            float(self.crowded_runs),
            anchor_counts["runs"],
        )
        anchor_codes, _ = pd.factorize(anchor_counts["anchor"])
        is_hot = (
            np.bincount(anchor_codes, run_counts)[anchor_codes] >= self.crowded_runs
        )
        is_repeated = anchor_counts["shared"] | (
            np.bincount(anchor_codes)[anchor_codes] > 1
        )
        requests = _records(
            ANCHOR_REQUEST_DTYPE,
            anchor_counts["anchor"][is_repeated],
            is_hot[is_repeated],
        )
        block_ids, row_offsets = _group_by_destination(
            _expand_source_ids(bucket["block"], bucket["tallies"], ANCHOR_COUNT_DTYPE)[
                is_repeated
            ]
        )
        bucket_ids = np.full(len(block_ids), bucket["shelf"][0].as_py())
        return pa.table(
            {
                "shelf": bucket_ids,
                "block": block_ids,
                "wanted": _pack_records(requests, row_offsets),
            }
        )

    def send(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs)
        runs = self._runs(block)
        requests = _unpack_records(messages["wanted"], ANCHOR_REQUEST_DTYPE)
        bucket_ids = _expand_source_ids(
            messages["shelf"], messages["wanted"], ANCHOR_REQUEST_DTYPE
        ).astype(np.uint64)
        request_indices = pd.Index(bucket_ids << 32 | requests["anchor"]).get_indexer(
            runs["anchor"]
        )
        runs = runs[request_indices >= 0]
        is_hot = requests["crowded"][request_indices[request_indices >= 0]]
        hot_runs = runs[is_hot]
        outgoing_runs = [runs[~is_hot]]
        for _, canonical_starts, _ in self._equal_windows(
            block.data, hot_runs, block.owners(hot_runs)
        ):
            starts = np.unique(canonical_starts)
            anchors = self._shelved(hash_windows(block.data, starts, self.width))
            outgoing_runs.append(make_runs(anchors, starts, 1))
        # The last step needs the hot runs again, so route them back to this block via a bucket.
        own_id = [block.number]
        passthrough = {
            "shelf": own_id,
            "block": own_id,
            "held": _pack_records(hot_runs, [0, len(hot_runs)]),
        }
        return _concat_tables(
            self._fragments(block, np.concatenate(outgoing_runs)), passthrough
        )

    def sort_shelf(self, bucket: pa.Table) -> pa.Table:
        fragments = _unpack_records(bucket["fragments"], FRAGMENT_DTYPE)
        data = _unpack_records(bucket["text"], np.uint8)
        offsets = lengths_to_offsets(
            fragments["count"].astype(np.int64) + self.width - 1
        )
        runs = make_runs(fragments["anchor"], offsets[:-1], fragments["count"])
        removal_mask = np.zeros(len(data), bool)
        for starts, _, is_duplicate in self._equal_windows(
            data, runs, fragments["doc_id"]
        ):
            removal_mask[starts] = is_duplicate

        starts, ends = _find_true_runs(removal_mask)
        fragment_indices = find_text_indices(offsets, starts)
        starts_in_block = (
            fragments["start"][fragment_indices] + starts - offsets[fragment_indices]
        )
        block_ids, row_offsets = _group_by_destination(
            _expand_source_ids(bucket["block"], bucket["fragments"], FRAGMENT_DTYPE)[
                fragment_indices
            ]
        )
        removals = {
            "block": block_ids,
            "losses": _pack_records(
                _records(REMOVAL_DTYPE, ends - starts, starts_in_block), row_offsets
            ),
        }
        return _concat_tables(removals, bucket.select(["block", "held"]).drop_null())

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs)
        removal_mask = np.zeros(len(block.data), bool)
        removal_mask[
            get_window_starts(_unpack_records(messages["losses"], REMOVAL_DTYPE))
        ] = True
        hot_runs = _unpack_records(messages["held"], RUN)
        for starts, canonical_starts, is_duplicate in self._equal_windows(
            block.data, hot_runs, block.owners(hot_runs)
        ):
            removal_mask[starts] = is_duplicate | removal_mask[canonical_starts]

        # Extend `removal_mask` from the first byte of each duplicate window to all of its bytes.
        for start, end in zip(*_find_true_runs(removal_mask)):
            removal_mask[start : end + self.width - 1] = True
        doc_boundaries = block.offsets[
            (block.offsets > 0) & (block.offsets < len(removal_mask))
        ]
        split_points = doc_boundaries[
            removal_mask[doc_boundaries - 1] & removal_mask[doc_boundaries]
        ]
        starts, ends = (
            np.union1d(edges, split_points) for edges in _find_true_runs(removal_mask)
        )
        span_offsets = np.searchsorted(starts, block.offsets)
        doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(block.data[~removal_mask], kept_offsets),
            }
        )

    def _runs(self, block: _DocumentBlock) -> np.ndarray:
        runs = compute_anchor_runs(block.data, block.offsets, self.width)
        runs["anchor"] = self._shelved(runs["anchor"])
        return runs

    def _shelved(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.n_shelves << 32)

    def _fragments(self, block: _DocumentBlock, runs: np.ndarray) -> dict:
        """Serialize runs and their text into columns with one row per destination bucket."""
        runs = runs[np.argsort(runs["anchor"] >> 32, kind="stable")]
        doc_ids = block.owners(runs)
        records = _records(
            FRAGMENT_DTYPE, runs["anchor"], runs["count"], runs["start"], doc_ids
        )
        lengths = runs["count"] + self.width - 1
        text_chunks = [block.data[:0]]
        for batch in slice_by_weight(lengths, 1 << 20):
            text_chunks.append(
                block.data.take(concat_ranges(runs["start"][batch], lengths[batch]))
            )
        bucket_ids, row_offsets = _group_by_destination(runs["anchor"] >> 32)
        return {
            "shelf": bucket_ids,
            "block": np.full(len(bucket_ids), block.number),
            "fragments": _pack_records(records, row_offsets),
            "text": _pack_records(
                np.concatenate(text_chunks), lengths_to_offsets(lengths)[row_offsets]
            ),
        }

    def _equal_windows(
        self, data: np.ndarray, runs: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find equal windows by sorting them, one batch of anchors at a time.

        Yields the window starts, the start of each window's canonical copy (an equal window with
        the smallest document id), and whether that id is smaller than the window's own.
        """
        order = np.argsort(runs["anchor"], kind="stable")
        runs, doc_ids = runs[order], doc_ids[order]
        bounds = np.append(find_run_starts(runs["anchor"]), len(runs))
        for anchor_slice in slice_by_weight(
            np.diff(lengths_to_offsets(runs["count"])[bounds]), SORT_BATCH_SIZE
        ):
            batch = slice(bounds[anchor_slice.start], bounds[anchor_slice.stop])
            starts = get_window_starts(runs[batch])
            counts = runs["count"][batch]
            window_doc_ids = np.repeat(doc_ids[batch], counts)
            ranks = rank_suffixes(
                data, starts, self.width, np.repeat(runs["anchor"][batch], counts)
            )
            min_doc_ids = np.full(len(starts), NULL_ID_SENTINEL)
            canonical_starts = np.zeros(len(starts), np.int64)
            np.minimum.at(min_doc_ids, ranks, window_doc_ids)
            is_duplicate = window_doc_ids > min_doc_ids.take(ranks)
            np.maximum.at(canonical_starts, ranks, starts * ~is_duplicate)
            yield starts, canonical_starts.take(ranks), is_duplicate


def _records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _group_by_destination(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive records by destination, returning the destinations and group offsets."""
    group_starts = find_run_starts(destinations)
    return destinations[group_starts].astype(np.int64), np.append(
        group_starts, len(destinations)
    )


def _pack_records(records: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records[start:end].tobytes()) for start, end in pairwise(row_offsets)
    ]
    return pa.array(payloads, pa.binary())


def _unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    buffers = map(
        zstandard.ZstdDecompressor().decompress, column.drop_null().to_numpy()
    )
    return np.frombuffer(b"".join(buffers), dtype)


def _expand_source_ids(
    source_ids: pa.ChunkedArray, column: pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Return the source id of each record packed in `column`."""
    sizes = [
        zstandard.frame_content_size(payload) if payload else 0
        for payload in column.to_numpy()
    ]
    return np.repeat(source_ids.to_numpy(), np.array(sizes, np.int64) // dtype.itemsize)


def _concat_tables(*tables: dict | pa.Table) -> pa.Table:
    return pa.concat_tables(map(pa.table, tables), promote_options="default")


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
