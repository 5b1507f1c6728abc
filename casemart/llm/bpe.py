"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

`pretokenizer` splits texts into pieces. Within a piece, the adjacent pair with the lowest rank is
merged first, with ties going to the leftmost pair. Special tokens are treated as ordinary text.
"""

import base64
import heapq
import os
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from casemart.llm.batches import (
    to_binary_array,
    to_flat_bytes,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from casemart.llm.columns import text_or_empty, with_struct_fields
from casemart.llm.pretokenizer import build_pretokenizer

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
ID = np.dtype("<i4")
NO_MERGE = np.iinfo(ID).max

# Pieces of up to this many bytes use vectorized merging; longer ones use a heap.
SHORT_PIECE = 32

# Each task caches the ids of the first distinct pieces it sees, which tend to cover frequent ones.
CACHED_PIECES = 120_000

COLUMN_TYPES = {
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
    "round_trip": "boolean",
}


class Tokenizer:
    """Encodes and decodes Arrow arrays. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.token_lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], ID)
        merges = {
            ranks[token[:split]] * self.size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(np.array(list(merges), np.int64))
        self.merged_ids = np.array([*merges.values(), NO_MERGE], ID)
        self.pretokenizer = build_pretokenizer()
        # Seed the cache with the vocabulary, since a piece that is a token needs no merging.
        self.cached_pieces = pa.array(list(ranks), pa.binary())
        self.cached_ids = pa.array(
            [n.to_bytes(ID.itemsize, "little") for n in ranks.values()]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = to_flat_bytes(texts)
        piece_offsets = self.pretokenizer.piece_offsets(data, text_offsets)
        packed, id_offsets = to_flat_bytes(
            self._packed_ids(to_binary_array(data, piece_offsets))
        )
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        return packed.view(ID), id_offsets[first_pieces] // ID.itemsize

    def byte_offsets(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's byte offset within its text, given the output of `encode`."""
        starts = lengths_to_offsets(self.token_lengths.take(ids))
        return (starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))).astype(
            ID
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = self.tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, token_offsets = to_flat_bytes(tokens)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return to_binary_array(data, token_offsets[lengths_to_offsets(lengths)])

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, merging only distinct, uncached pieces."""
        n_cached = len(self.cached_pieces)
        dict_array = pa.concat_arrays([self.cached_pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.cached_ids, self._merge(dict_array.dictionary[n_cached:])]
        )
        cache_limit = len(self.ranks) + CACHED_PIECES
        self.cached_pieces, self.cached_ids = (
            dict_array.dictionary[:cache_limit],
            ids[:cache_limit],
        )
        return ids.take(dict_array.indices[n_cached:])

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply merges in a buffer with one slot per byte, as a piece never has more tokens."""
        data, offsets = to_flat_bytes(pieces)
        ids = self.byte_ids.take(data)
        starts = offsets[:-1]
        counts = np.diff(offsets)
        long_pieces = np.flatnonzero(counts > SHORT_PIECE)
        self._merge_short(ids, starts, counts)
        for idx in long_pieces:
            merged = self._merge_long(pieces[idx].as_py())
            ids[starts[idx] : starts[idx] + len(merged)], counts[idx] = merged, len(
                merged
            )
        return to_binary_array(
            ids.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts) * ID.itemsize,
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge short pieces in place, batched by decreasing length, one merge per piece per pass."""
        for width in range(SHORT_PIECE, 1, -1):
            pieces = np.flatnonzero(counts == width)
            if not len(pieces):
                continue
            windows = sliding_window_view(ids, width, writeable=True)
            rows = windows[starts[pieces]]
            pairs = rows[:, :-1] * np.int64(self.size) + rows[:, 1:]
            pair_ranks = self.merged_ids[self.pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            merge_positions = pair_ranks.argmin(axis=1)
            min_ranks = pair_ranks[np.arange(len(rows)), merge_positions]

            rows = np.where(
                np.arange(width) > merge_positions[:, None], np.roll(rows, -1), rows
            )
            rows[np.arange(len(rows)), merge_positions] = min_ranks
            mergeable = np.flatnonzero(min_ranks != NO_MERGE)
            windows[starts[pieces[mergeable]]] = rows.take(mergeable, axis=0)
            counts[pieces[mergeable]] -= 1

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a piece of any length in O(n log n) using a min-heap and a doubly linked list."""
        next_pos = list(range(1, len(piece) + 2))
        prev_pos = list(range(-1, len(piece)))
        heap = []

        def push_candidate(start: int) -> None:
            end = next_pos[next_pos[start]]
            if (
                end <= len(piece)
                and (rank := self.ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if middle is not None and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
                push_candidate(start)
                if start:
                    push_candidate(prev_pos[start])
        return [
            self.ranks[piece[start:end]]
            for start, end in enumerate(next_pos[:-1])
            if end
        ]


def load_tokenizer(ranks_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from a local file with a Base64 token and its rank on each line.

    Defaults to the 50,000-token vocabulary in the `TOKENIZER_DIR` directory.
    """
    return _read_ranks(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )


@cache
def _read_ranks(path: str) -> Tokenizer:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


def with_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    columns: Sequence[str] = ("token_ids", "token_offsets"),
) -> DataFrame:
    """Add the requested `columns` in a single pass, using one Python worker per task:

    - `token_ids`: the token ids;
    - `token_offsets`: each token's byte offset in the UTF-8 text;
    - `packed_ids`: the ids as little-endian 32-bit integers;
    - `decoded`: the bytes that the ids decode to;
    - `round_trip`: whether the decoded bytes match the original text.

    Null or empty text has no tokens, and long text is never truncated. Rows are processed
    independently, so there is no shuffle and duplicate rows or ids are preserved.
    """

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        id_lists = to_list_array(ids, offsets)
        builders = {
            "token_ids": lambda: id_lists,
            "token_offsets": lambda: to_list_array(
                tokenizer.byte_offsets(ids, offsets), offsets
            ),
            "packed_ids": lambda: to_binary_array(ids, offsets * ID.itemsize),
            "decoded": lambda: tokenizer.decode(id_lists),
            "round_trip": lambda: pc.equal(
                tokenizer.decode(id_lists), texts.cast(pa.binary())
            ),
        }
        return pa.StructArray.from_arrays(
            [builders[name]() for name in columns], columns
        )

    fields = ", ".join(f"{name}: {COLUMN_TYPES[name]}" for name in columns)
    return with_struct_fields(
        docs, map_slices(text_or_empty(), tokenize_batch, f"struct<{fields}>")
    )


def decoded(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids to bytes. A null list gives empty bytes, and an unknown id raises an error.

    The result is not cast to string, since a slice of a document's ids may end mid-character.
    """
    return map_slices(token_ids, tokenizer.decode, "binary")
