from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import queries
from casemart.llm.bpe import Tokenizer, load_tokenizer
from casemart.llm.feistel import FeistelPermutation
from casemart.llm.shards import read_layout, read_sequences, write_shards
from casemart.session import settings
from tests.llm.corpus import documents, edge_case_documents, generate_text, write_corpus
from tests.support import collect_sorted_rows


def read_shard_bytes(output_dir) -> list[bytes]:
    shard_paths = {
        int(p.parent.name.split("=")[1]): p
        for p in Path(output_dir).glob("shards/*/part-*")
    }
    return [shard_paths[shard_id].read_bytes() for shard_id in range(len(shard_paths))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices)
    assert list(permutation.backward(slots)) == list(indices)


def test_permutation_decorrelates_indices_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    for left, right in (
        (slots_a, indices),
        (slots_a, slots_b),
        (slots_a[1:], slots_a[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([-1]))


def test_edge_case_documents_are_written_to_expected_slots(spark, tmp_path):
    tokenizer = load_tokenizer()
    output_dir = str(tmp_path / "out")
    layout = write_shards(
        documents(spark, edge_case_documents()), tokenizer, output_dir, "k", 128, 200
    )

    rows = sorted(
        edge_case_documents(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    encoded = [
        [*tokenizer.encode(pa.array([text or ""]))[0], tokenizer.size]
        for _, text in rows
    ]
    token_stream = np.concatenate(encoded).astype("<u2")
    assert (layout, layout.n_tokens) == (
        read_layout(spark, output_dir),
        len(token_stream),
    )
    sequences = np.pad(
        token_stream, (0, -len(token_stream) % 128), constant_values=tokenizer.size
    )
    sequences = sequences.reshape(-1, 128)

    shards = read_shard_bytes(output_dir)
    assert len(shards) == layout.n_shards > 3
    assert {len(shard) for shard in shards[:-1]} == {200 * layout.stride}
    for sequence_id, slot in enumerate(
        layout.permutation.forward(np.arange(len(sequences)))
    ):
        shard, offset = layout.locate(slot)
        assert shards[shard][offset : offset + 256] == sequences[sequence_id].tobytes()

    resumed_rows = collect_sorted_rows(
        read_sequences(spark, output_dir, first_slot=333), "slot", "sequence", "tokens"
    )
    assert [slot for slot, _, _ in resumed_rows] == list(range(333, len(sequences)))
    assert all(
        tokens == sequences[sequence_id].tobytes()
        for _, sequence_id, tokens in resumed_rows
    )
    doc_index = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/documents"),
        "first_token",
        "doc_id",
        "n_tokens",
    )
    assert [row[1:] for row in doc_index] == [
        (row[0], len(ids)) for row, ids in zip(rows, encoded)
    ]


def test_shards_are_identical_across_partition_and_wave_counts_with_32_bit_ids(
    spark, tmp_path
):
    large_id_tokenizer = Tokenizer(
        {bytes([value]): 70_000 + value for value in range(256)}
    )
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(40)]
    )
    layout = write_shards(
        docs_df.coalesce(1),
        large_id_tokenizer,
        str(tmp_path / "a"),
        "k",
        64,
        16,
        waves=1,
    )
    write_shards(
        docs_df.repartition(3),
        large_id_tokenizer,
        str(tmp_path / "b"),
        "k",
        64,
        16,
        waves=2,
    )
    assert read_shard_bytes(tmp_path / "a") == read_shard_bytes(tmp_path / "b")
    assert layout.token_bytes == 4
    assert (
        np.frombuffer(read_shard_bytes(tmp_path / "a")[0], "<u4")[:64].min() >= 70_000
    )
    with pytest.raises(FileExistsError):
        write_shards(docs_df, large_id_tokenizer, str(tmp_path / "a"), "k")


def test_documents_with_same_id_sort_by_full_text_across_range_partitions(
    spark, tmp_path
):
    byte_tokenizer = Tokenizer({bytes([value]): value for value in range(256)})
    texts = [
        f"{generate_text(seed % 7, 20)} {generate_text(seed, 3)}" for seed in range(60)
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        layout = write_shards(docs_df, byte_tokenizer, str(tmp_path), "k", 64, 1000)
    sequences = collect_sorted_rows(
        read_sequences(spark, str(tmp_path)), "sequence", "tokens"
    )
    token_stream = np.frombuffer(b"".join(tokens for _, tokens in sequences), "<u2")[
        : layout.n_tokens
    ]
    assert list(token_stream) == [
        token for text in sorted(texts) for token in (*text.encode(), 256)
    ]


@pytest.mark.parametrize(
    "rows, n_tokens", [([], []), ([(1, None), (2, "Hello world")], [(4,)])]
)
def test_shard_listing_for_tiny_or_empty_corpus(spark, tmp_path, rows, n_tokens):
    listing_df = queries.training_shards(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(listing_df, "n_tokens") == n_tokens
