import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from casemart.llm import queries
from casemart.llm.bk_tree import BKForest, hamming_distance
from casemart.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    stored,
    write_corpus,
)
from tests.support import (
    get_data_dir,
    find_reference_components,
    sort_rows,
    collect_sorted_rows,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def deduplicate_brute_force(docs):
    fingerprints = [compute_reference_fingerprint(text) for _, text in docs]
    components = find_reference_components(
        (a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 2
    )
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(docs, fingerprints)
            if value in components[fingerprint]
        ]
        min_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        yield doc_id, f"{fingerprint:016x}", min_id, len(member_ids)


def make_near_duplicate_fingerprints(count):
    """Generate distinct fingerprints by flipping one to three bits of previously generated ones."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_forest_finds_exactly_the_same_bucket_pairs_within_radius(radius):
    fingerprints = make_near_duplicate_fingerprints(600)
    buckets = np.arange(len(fingerprints)) % 3
    matches = BKForest.build(buckets, fingerprints).search(
        buckets, fingerprints, radius
    )
    expected_mask = (
        hamming_distance(fingerprints[:, None], fingerprints) <= radius
    ) & (buckets[:, None] == buckets)
    assert sorted(zip(*matches)) == sorted(
        map(tuple, fingerprints[np.argwhere(expected_mask)])
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, as_if_huge):
    fingerprints = make_near_duplicate_fingerprints(300).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius=2, tree_size=24).collect()
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert find_reference_components(edges) == find_reference_components(expected_edges)


def test_groups_match_brute_force_on_sample_corpus_with_edge_cases(spark, tmp_path):
    docs = (
        stored(get_data_dir("sf0.001"), "documents", "doc_id", "text")
        + edge_case_documents()
    )
    words = generate_text(5, 2000).split()
    docs += [(500 + i, " ".join(words[8 * i :])) for i in range(12)]
    docs += [
        (600, "two words"),
        (601, "TWO\twords "),
        (602, "a b c d"),
        (603, "É"),
        (604, "é"),
    ]
    result_df = queries.simhash_groups(spark, write_corpus(tmp_path, documents=docs))
    assert collect_sorted_rows(result_df) == sort_rows(deduplicate_brute_force(docs))


def test_keeps_one_row_per_group_including_skewed_groups(spark, as_if_huge):
    duplicate_docs = [
        (doc_id, generate_text(99).upper()) for doc_id in range(100, 140)
    ] + [(99, generate_text(99))]
    rows = drop_near_duplicates(
        documents(spark, edge_case_documents() + duplicate_docs)
    ).collect()
    expected_ids = [None, -8, 1, 4, 5, 6, 7, 7, 10, 11, 12, 99]
    assert sort_rows((row.doc_id,) for row in rows) == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert_other_columns_preserved(rows)


def test_empty_corpus_produces_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
