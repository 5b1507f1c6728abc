import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from casemart.llm import bpe, queries
from casemart.llm.batches import to_binary_array, to_flat_bytes, to_list_array
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    stored,
)
from tests.support import get_data_dir, get_query_plan, collect_sorted_rows

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("'' \n\t\xa0strevmldS1é!.😀", max_size=14), max_size=8
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return tiktoken.Encoding(
        "expected",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


def encode(tokenizer, texts):
    return to_list_array(*tokenizer.encode(pa.array(texts, "string"))).to_pylist()


@settings(deadline=None, max_examples=300)
@given(texts=EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(tokenizer, texts):
    data, offsets = to_flat_bytes(pa.array(texts, "string"))
    pieces = to_binary_array(data, tokenizer.pretokenizer.piece_offsets(data, offsets))
    matches = [
        match for text in texts for match in regex.findall(PRETOKENIZE_PATTERN, text)
    ]
    assert pieces.cast("string").to_pylist() == matches


@settings(deadline=None)
@given(texts=st.lists(st.text(max_size=60), max_size=5) | EDGE_CASE_TEXTS)
def test_token_ids_match_tiktoken(tokenizer, expected_ids, texts):
    assert encode(tokenizer, texts) == list(map(expected_ids, texts))


def test_repeated_pairs_merge_left_to_right_in_short_and_long_pieces(
    tokenizer, expected_ids
):
    texts = [
        unit * count for unit in ("a", "ab", "=", "\x00", "é") for count in range(1, 70)
    ]
    assert encode(tokenizer, texts) == list(map(expected_ids, texts))


def test_piece_cache_respects_size_limit(tokenizer, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 1)
    for text in ("first wordings here", "first rewordings of wordings"):
        assert encode(tokenizer, [text]) == [expected_ids(text)]
    assert len(tokenizer.cached_pieces) == len(tokenizer.ranks) + 1


@pytest.mark.parametrize("ids", [[-1], [10**6], [None]])
def test_decode_rejects_unknown_token_ids(tokenizer, ids):
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_documents_round_trip(spark, tokenizer, expected_ids):
    encoded_df = bpe.with_tokens(documents(spark, edge_case_documents()), tokenizer)
    rows = encoded_df.withColumn(
        "again", bpe.decoded(col("token_ids"), tokenizer)
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == edge_case_documents()
    assert_other_columns_preserved(rows, "token_ids")
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.token_ids == expected_ids(row.text or "")
        assert row.again == text_bytes
        spans = zip(row.token_offsets, [*row.token_offsets[1:], len(text_bytes)])
        assert [
            tokenizer.ranks[text_bytes[start:end]] for start, end in spans
        ] == row.token_ids


def test_with_tokens_handles_empty_input(spark, tokenizer):
    assert bpe.with_tokens(documents(spark, []), tokenizer).collect() == []


def test_computes_corpus_digests_without_shuffle(spark, expected_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    result_df = queries.token_round_trip(spark, get_data_dir("sf0.001"))
    docs = stored(get_data_dir("sf0.001"), "documents", "doc_id", "text")
    assert collect_sorted_rows(result_df) == sorted(
        build_expected_row(*doc) for doc in docs
    )
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count("EvalPython") == 1
    )
