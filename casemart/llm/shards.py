"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are concatenated in id order, each followed by an end-of-text token, and the stream is
split into fixed-length sequences. A keyed permutation assigns each sequence a slot. A shard stores
a range of slots as fixed-size records, so a trainer reads sequentially and can resume at any slot
with one seek. A complete output folder contains:

    shards/shard=N/part-...   records: little-endian ids, then a terminator of one all-zero id
    documents/                Parquet: doc_id, first_token and n_tokens within the stream
    layout/                   Parquet: one row of `ShardLayout`, written last

The terminator serves as the line separator for Spark's text writer, so the files go through the
normal commit protocol, which works on any file system and tolerates executor loss.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, rpad, substring

from casemart.llm.batches import (
    SLICE_SIZE,
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from casemart.llm.bpe import Tokenizer
from casemart.llm.columns import text_or_empty
from casemart.llm.feistel import FeistelPermutation
from casemart.runtime import materialize
from casemart.session import settings
from casemart.sources import files

# Delete each step's shuffle files as soon as its result is stored, to bound disk usage.
LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Range partitioning collects sampled keys on the driver, so keys use only a prefix of the text.
RANGE_KEY_CHARS = 32

SEQUENCES_SCHEMA = (
    "slot long, sequence long, shard long, byte_offset long, tokens binary"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. The last sequence is padded with end-of-text tokens."""

    key: str
    sequence_length: int
    sequences_per_shard: int
    end_of_text: int
    token_bytes: int
    n_tokens: int = 0

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def sequence_bytes(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def stride(self) -> int:
        return self.sequence_bytes + self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard id and byte offset of a slot's record."""
        shard, record_index = divmod(slot, self.sequences_per_shard)
        return shard, record_index * self.stride


def write_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 3,
) -> ShardLayout:
    """Write all documents to a new folder. Output bytes do not depend on how `docs` is partitioned.

    Null ids sort first, and ties on id are broken by text. Duplicate rows are kept, a null or empty
    text becomes a single end-of-text token, and a long text spans multiple sequences. Other columns
    are ignored. Empty input produces no shards. The write is split into `waves` passes, so that
    each pass shuffles only its share of the tokens.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    token_bytes = 2 if tokenizer.size < 1 << 16 else 4
    layout = ShardLayout(
        key, sequence_length, sequences_per_shard, tokenizer.size, token_bytes
    )

    with settings(spark, LOW_DISK_USAGE_CONF):
        stream, n_tokens = _build_token_stream(docs, tokenizer, layout)
        layout = replace(layout, n_tokens=n_tokens)
        stream.drop("tokens").write.parquet(f"{folder}/documents")
        files.make_dir(spark, f"{folder}/shards")
        shards_per_wave = max(1, math.ceil(layout.n_shards / waves))
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.n_shards)
            )
            writer = (
                _records(stream, layout, shards)
                .write.mode("append")
                .partitionBy("shard")
            )
            writer.text(
                f"{folder}/shards", compression="none", lineSep="\0" * token_bytes
            )
    spark.createDataFrame(pa.Table.from_pylist([asdict(layout)])).write.parquet(
        f"{folder}/layout"
    )
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    return ShardLayout(**spark.read.parquet(f"{folder}/layout").first().asDict())


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the records from `first_slot` onward, without opening earlier shards.

    Returns `slot`, `sequence` (index in the token stream), `shard`, `byte_offset` and binary `tokens`.
    """
    layout = read_layout(spark, folder)
    if not layout.n_shards:
        return spark.createDataFrame([], SEQUENCES_SCHEMA)

    def parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                start = shard * layout.sequences_per_shard
                stop = min(start + layout.sequences_per_shard, layout.n_sequences)
                slots = np.arange(start, stop)
                records = np.frombuffer(content.as_buffer(), np.uint8)
                tokens = records.reshape(len(slots), layout.stride)[
                    :, : layout.sequence_bytes
                ]
                shard_ids, byte_offsets = layout.locate(slots)
                columns = {
                    "slot": slots,
                    "sequence": layout.permutation.backward(slots),
                    "shard": shard_ids,
                    "byte_offset": byte_offsets,
                    "tokens": to_binary_array(
                        tokens, np.arange(len(slots) + 1) * tokens.shape[1]
                    ),
                }
                yield pa.record_batch(columns)[max(0, first_slot - start) :]

    shards = (
        spark.read.format("binaryFile")
        .load(f"{folder}/shards")
        .select("shard", "content")
    )
    return shards.filter(col("shard") >= layout.locate(first_slot)[0]).mapInArrow(
        parse_shards, SEQUENCES_SCHEMA
    )


def _build_token_stream(
    docs: DataFrame, tokenizer: Tokenizer, layout: ShardLayout
) -> tuple[DataFrame, int]:
    """Return each document's `tokens` with their global offset, and the total token count.

    Tasks compute local offsets per sorted range partition; cumulative totals make them global.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_emitted = 0
        for batch in batches:
            for rows in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE
            ):
                ids, offsets = tokenizer.encode(batch["text"][rows])
                ids = ids.astype(f"<u{layout.token_bytes}")
                ids = np.insert(ids, offsets[1:], layout.end_of_text)
                offsets += np.arange(len(offsets))
                columns = {
                    "part": np.full(
                        len(offsets) - 1, TaskContext.get().partitionId(), np.int32
                    ),
                    "doc_id": batch["doc_id"][rows],
                    "first_token": tokens_emitted + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "tokens": to_binary_array(ids, offsets * layout.token_bytes),
                }
                yield pa.record_batch(columns)
                tokens_emitted += len(ids)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = texts.repartitionByRange(
        "doc_id", substring("text", 1, RANGE_KEY_CHARS)
    )
    encoded = materialize(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            tokenize,
            "part int, doc_id long, first_token long, n_tokens long, tokens binary",
        )
    )
    totals = dict(encoded.groupBy("part").sum("n_tokens").collect())
    partition_offsets = lengths_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0) + 1)]
    )
    base_offset = from_json(lit(str(partition_offsets.tolist())), "array<long>")[
        col("part")
    ]
    stream = encoded.withColumn("first_token", base_offset + col("first_token")).drop(
        "part"
    )
    return stream, int(partition_offsets[-1])


def _records(stream: DataFrame, layout: ShardLayout, shards: range) -> DataFrame:
    """Build the records for the given shards in slot order, with one partition per shard."""
    seq_len = layout.sequence_length

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = to_flat_bytes(batch["tokens"])
            first_pos = batch["first_token"].to_numpy()
            last_pos = first_pos + np.diff(offsets) // layout.token_bytes - 1
            n_chunks = last_pos // seq_len - first_pos // seq_len + 1
            doc_idx = np.repeat(np.arange(len(first_pos)), n_chunks)
            sequence_ids = concat_ranges(first_pos // seq_len, n_chunks)
            starts = np.maximum(sequence_ids * seq_len, first_pos[doc_idx])
            chunk_offsets = (
                offsets[doc_idx] + (starts - first_pos[doc_idx]) * layout.token_bytes
            )
            slots = layout.permutation.forward(sequence_ids)
            shard = slots // layout.sequences_per_shard
            columns = {
                "shard": shard,
                "slot": slots,
                "start": starts,
                "tokens": to_binary_array(data, np.append(chunk_offsets, len(data))),
            }
            yield pa.record_batch(columns).filter(
                (shard >= shards.start) & (shard < shards.stop)
            )

    chunks = stream.select("first_token", "tokens").mapInArrow(
        split_into_chunks, "shard long, slot long, start long, tokens binary"
    )
    by_shard = chunks.withColumn("range", (col("shard") - shards.start).cast("int"))
    sequences = (
        by_shard.repartitionById(len(shards), "range")
        .groupBy("range", "shard", "slot")
        .agg(expr("listagg(tokens) WITHIN GROUP (ORDER BY start)").alias("tokens"))
    )
    pad_token = lit(layout.end_of_text.to_bytes(layout.token_bytes, "little"))
    record = rpad("tokens", layout.sequence_bytes, pad_token).cast("string")
    return sequences.sortWithinPartitions("shard", "slot").select(
        "shard", record.alias("record")
    )
