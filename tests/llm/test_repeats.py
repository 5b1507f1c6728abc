import hashlib
import math
import random
import re
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import anchors, queries
from casemart.llm.repeats import (
    MAX_BLOCK_BYTES,
    choose_block_size,
    deduplicate_substrings,
)
from casemart.llm.suffix_sort import rank_suffixes
from tests.llm.corpus import documents, edge_case_documents, generate_text, stored
from tests.support import get_data_dir, sort_rows, get_query_plan, collect_sorted_rows


def remove_repeats_brute_force(docs, width=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    sort_keys = {
        doc_id: math.inf if doc_id is None else doc_id for doc_id, _ in encoded_docs
    }
    first_seen = {}
    for doc_id, data in sorted(encoded_docs, key=lambda doc: sort_keys[doc[0]]):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if (
                first_seen.setdefault(data[pos : pos + width], sort_keys[doc_id])
                < sort_keys[doc_id]
            ):
                removal_mask[pos : pos + width] = b"\1" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, docs, width=50, **partition_options):
    rows = deduplicate_substrings(
        documents(spark, docs), width, **partition_options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(remove_repeats_brute_force(docs, width))


@settings(deadline=None)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"a" * 20, b"ab" * 12]), max_size=40
    ),
    depth=st.integers(8, 50),
    n_buckets=st.integers(1, 3),
)
def test_suffix_ranks_match_reference_sort(parts, depth, n_buckets):
    text = b"".join(parts)
    starts = np.arange(max(0, len(text) - depth + 1))
    buckets = starts * n_buckets // max(1, len(starts))
    keys = [
        (bucket, text[start : start + depth]) for bucket, start in zip(buckets, starts)
    ]
    ranks = rank_suffixes(np.frombuffer(text, np.uint8), starts, depth, buckets)
    sorted_keys = sorted(keys)
    assert list(ranks) == [bisect_left(sorted_keys, key) for key in keys]


@settings(deadline=None)
@given(
    texts=st.lists(st.text("ab", max_size=200), max_size=5), width=st.integers(8, 20)
)
def test_runs_cover_all_windows_and_equal_windows_share_an_anchor(texts, width):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "WINDOWS_AT_A_TIME", 37)
        runs = anchors.compute_anchor_runs(
            np.frombuffer(data, np.uint8), offsets, width
        )
    starts = anchors.get_window_starts(runs)
    anchor_by_window = {}
    spans = zip(offsets, offsets[1:])
    assert list(starts) == [
        pos for begin, end in spans for pos in range(begin, end - width + 1)
    ]
    for start, anchor in zip(starts, np.repeat(runs["anchor"], runs["count"])):
        assert (
            anchor_by_window.setdefault(data[start : start + width], anchor) == anchor
        )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = generate_text(1, 40)[:120]
    docs = [
        (1, passage[:60]),
        (2, passage[60:]),
        (3, f"[{passage[:49]}]"),
        (4, f"<{passage[:50]}>"),
        (5, passage[30:90]),
        (6, f"{passage[30:90]}!{passage[:55]}"),
    ]
    retained_by_id = dict(
        collect_sorted_rows(
            deduplicate_substrings(documents(spark, docs)), "doc_id", "kept"
        )
    )
    assert retained_by_id == {doc_id: text.encode() for doc_id, text in docs} | {
        4: b"<>",
        6: b"!",
    }


def test_edge_case_documents_match_brute_force(spark):
    later_duplicates = [
        (20, "x" * 70_000),
        (21, generate_text(10, 3000)),
        (22, "é" * 40),
        (23, "é" * 30 + "è"),
    ]
    assert_matches_brute_force(
        spark, edge_case_documents() + later_duplicates, block_bytes=100_000
    )


@pytest.mark.parametrize("crowded_runs", [3, 8192])
def test_deduplicates_shared_passages_across_blocks(spark, crowded_runs):
    rng = random.Random(1)
    passages = [generate_text(seed, rng.randint(1, 9)) for seed in range(12)]
    docs = [
        (rng.randrange(200), " ".join(rng.choices(passages, k=6))) for _ in range(300)
    ]
    assert_matches_brute_force(
        spark, docs, 30, block_bytes=5000, crowded_runs=crowded_runs
    )


def test_block_pair_count_scales_linearly_until_max_block_size():
    small_pair_count, large_pair_count = (
        (size // choose_block_size(size)) ** 2 for size in (2 << 30, 8 << 30)
    )
    assert large_pair_count == 4 * small_pair_count
    assert 0 < choose_block_size(1) < choose_block_size(10**14) == MAX_BLOCK_BYTES


def test_empty_corpus_produces_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_with_single_file_scan(spark):
    docs = stored(get_data_dir("sf0.001"), "documents", "doc_id", "text")
    result_df = queries.repeated_passages(spark, get_data_dir("sf0.001"))
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in remove_repeats_brute_force(docs)
    ]
    assert get_query_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
