"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. Two
fingerprints within Hamming distance r must match on one of r + 1 bit blocks. Each fingerprint is
therefore searched only in the buckets of its blocks, and oversized buckets are split again on the
remaining bits. Buckets are assigned to shards of bounded size, whose trees are built on executors.
The trees are broadcast to the probes if their measured size allows, and joined by shard otherwise.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, fields
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from casemart.llm.batches import to_list_array, map_slices
from casemart.llm.bk_tree import BKForest
from casemart.llm.columns import row_key, text_or_empty, join_by_row_key
from casemart.operators.components import connected_components
from casemart.operators.groups import top_per_key, union_all
from casemart.operators.joins import small_lookup_join
from casemart.runtime import materialize

HASH_SEED = 42
PROBE_BATCH_SIZE = 2048

# Searching among near-duplicates visits much of the tree, so trees are kept smaller than shards.
FULL_TREES_PER_SHARD = 8
FOREST_COLUMNS = [field.name for field in fields(BKForest)]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's shingles as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates, so a tie gives 0. A text shorter than
    `shingle_words` forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return map_slices(coalesce(text, lit("")).cast("binary"), hash_batch, "long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `row_key` (as `key`), `fingerprint` and near-duplicate group.

    A group is a connected component of fingerprints linked within Hamming distance `radius`. It is
    described by `component_id` (its smallest id), `first_key` (that document's key) and
    `group_size`. Null texts and texts without words share fingerprint 0. Repeated rows count as
    duplicates, but rows that share only an id do not. A group with only null ids has a null
    `component_id`. `tree_size` controls how the work is partitioned and does not affect the result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            row_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints.select("fingerprint"), radius, tree_size)
    )
    components = materialize(components.toDF("fingerprint", "group"))
    grouped = small_lookup_join(
        fingerprints, components, "fingerprint", "left", spread_by="key"
    )
    grouped = grouped.withColumn("group", coalesce("group", "fingerprint"))
    min_key = F.min(struct(col("doc_id").isNull(), "key"))["key"].alias("first_key")
    groups = grouped.groupBy("group").agg(min_key, count("*").alias("group_size"))
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    first_key = coalesce("first_key", "key")
    return small_lookup_join(
        grouped, duplicate_groups, "group", "left", spread_by="key"
    ).select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        first_key.alias("first_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group found by `group_near_duplicates`.

    Ties on id are broken by row contents. All columns are preserved.
    """
    groups = group_near_duplicates(docs, shingle_words, radius).filter(
        col("group_size") > 1
    )
    canonical_count = count_if(col("key") == col("first_key")).alias("first_rows")
    counts_by_key = materialize(groups.groupBy("key").agg(canonical_count))
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    joined = join_by_row_key(packed, counts_by_key)
    deduplicated = joined.filter(coalesce("first_rows", lit(1)) == 1)
    if not counts_by_key.filter(col("first_rows") > 1).isEmpty():
        tied_rows = joined.filter(col("first_rows") > 1)
        first_per_key = top_per_key(
            tied_rows, ["doc_id", "text"], [col("row").cast("string")], 1
        )
        deduplicated = deduplicated.union(first_per_key.drop("place"))
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges that connect all `fingerprint` values within Hamming distance `radius`.

    Each shard links its local components to one representative each, instead of emitting all pairs.
    """

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = BKForest.build(
            shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
        )
        arrays = {
            name: to_list_array(values, [0, len(values)])
            for name, values in asdict(forest).items()
        }
        return pa.table({"shard": shard["shard"][:1], **arrays})

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                buckets, probes, *forest_arrays = (
                    cell.values.to_numpy() for cell in row
                )
                forest = BKForest(*forest_arrays)
                yield pa.record_batch(
                    _build_star_edges(forest, buckets, probes, radius),
                    ["node", "other"],
                )

    members = _assign_buckets(fingerprints.distinct(), radius, tree_size)
    n_shards = max(1, math.ceil(members.count() / (FULL_TREES_PER_SHARD * tree_size)))
    shards = members.withColumn("shard", pmod("bucket", lit(n_shards))).groupBy("shard")
    forest_schema = ", ".join(f"{name} array<long>" for name in FOREST_COLUMNS)
    forests = materialize(
        shards.applyInArrow(build_forest, f"shard long, {forest_schema}")
    )
    probes = shards.agg(collect_list(struct("bucket", "fingerprint")).alias("probes"))
    with_trees = small_lookup_join(probes, forests, "shard", spread_by="shard")
    search_inputs = with_trees.select(
        "probes.bucket", "probes.fingerprint", *FOREST_COLUMNS
    )
    return search_inputs.mapInArrow(search_forests, "node long, other long")


def _assign_buckets(fingerprints: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Assign distinct fingerprints to buckets of at most `max_size`, so near-duplicates share one.

    A bucket contains the fingerprints that match under a bit mask. Each pass adds bits to the masks
    of oversized buckets. This terminates because the number of unmasked bits bounds bucket size.
    """
    if max_size < 2**radius:
        raise ValueError(
            f"With a radius of {radius}, trees must hold {2**radius} fingerprints"
        )
    pending, masks, assigned = (
        materialize(fingerprints).withColumn("mask", lit(0)),
        [0],
        [],
    )
    mask = col("mask")
    bucket = xxhash64(mask, mask.bitwiseAND(col("fingerprint"))).alias("bucket")
    while masks:
        refined_masks = map_from_arrays(
            lit(masks), lit([_refine_mask(m, radius) for m in masks])
        )
        members = pending.select(
            "fingerprint", explode(refined_masks[mask]).alias("mask")
        )
        # Deduplicate, since different masks can be refined into the same mask.
        members = (members.distinct() if assigned else members).select("*", bucket)
        oversized = materialize(
            members.groupBy("bucket", "mask").count().filter(f"count > {max_size}")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            flags = oversized.select("bucket", lit(True).alias("oversized"))
            flagged = small_lookup_join(
                members, flags, "bucket", "left", spread_by="fingerprint"
            )
            flagged = materialize(flagged)
            pending = flagged.filter("oversized")
            members = flagged.filter("oversized IS NULL")
        assigned.append(members.select("bucket", "fingerprint"))
    return union_all(assigned)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into `radius + 1` blocks and return the mask extended by each."""
    bits = np.int64(1) << np.arange(64)
    blocks = np.array_split(bits[bits & mask == 0], radius + 1)
    return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]


def _build_star_edges(
    forest: BKForest, buckets: np.ndarray, probes: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Search a shard's trees and link each fingerprint to the smallest in its local component."""
    nodes = np.unique(forest.fingerprints)
    roots = np.arange(len(nodes))
    for start in range(0, len(probes), PROBE_BATCH_SIZE):
        batch = slice(start, start + PROBE_BATCH_SIZE)
        edges = np.searchsorted(
            nodes, forest.search(buckets[batch], probes[batch], radius)
        )
        while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return [nodes[is_child], nodes[roots[is_child]]]
