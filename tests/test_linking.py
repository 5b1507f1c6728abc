"""Check record linkage and precedent search against brute-force pairwise comparison."""

import random
import re
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from casemart.functions.check_sql import PHONE_VALUE
from casemart.linking.accounts import linked_accounts
from casemart.linking.incidents import incident_clusters
from casemart.linking.precedents import similar_resolved_complaints
from casemart.reports.check_sql import USER_SCORECARD
from casemart.reports.people import person_scorecard
from tests.support import (
    assert_same_rows,
    get_data_dir,
    find_reference_components,
    query,
    write_source_tables,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def source_dir(request) -> str:
    if request.param == "sample":
        return get_data_dir("sf0.01")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


def has_matching_value(left: tuple, right: tuple) -> bool:
    return any(a is not None and a == b for a, b in zip(left, right))


def find_account_groups(source_dir: str) -> dict[int, frozenset]:
    sql = f"SELECT id, nullif({PHONE_VALUE}, 0), nullif(lower(trim(email, ' ')), '') FROM users"
    users = query(source_dir, sql)
    edges = [
        (a[0], b[0])
        for a, b in combinations(users, 2)
        if has_matching_value(a[1:], b[1:])
    ]
    return find_reference_components(edges + [user[:1] for user in users])


def test_linked_accounts(spark, source_dir):
    groups = find_account_groups(source_dir)
    expected = [(user_id, min(group), len(group)) for user_id, group in groups.items()]
    assert_same_rows(linked_accounts(spark, source_dir).collect(), expected)


def test_person_scorecard_aggregates_complaints_across_linked_accounts(
    spark, awkward_dir
):
    counts_by_user = {
        row[0]: (1, row[1] > 0, *row[1:6]) for row in query(awkward_dir, USER_SCORECARD)
    }
    expected = [
        (min(group), *map(sum, zip(*(counts_by_user[user_id] for user_id in group))))
        for group in set(find_account_groups(awkward_dir).values())
    ]
    assert_same_rows(person_scorecard(spark, awkward_dir).collect(), expected)


def test_incident_clusters(spark, source_dir):
    sql = """SELECT created_at, id, if(length(a) >= 10, a, NULL), if(length(d) >= 10, d, NULL)
        FROM (
            SELECT *, lower(trim(address, ' ')) AS a, lower(trim(description, ' ')) AS d
            FROM complaints WHERE deleted_at IS NULL
        ) ORDER BY created_at"""
    complaints = query(source_dir, sql)
    max_gap = timedelta(hours=72)
    edges = [
        (a[:2], b[:2])
        for a, b in combinations(complaints, 2)
        if b[0] - a[0] <= max_gap and has_matching_value(a[2:], b[2:])
    ]
    groups = find_reference_components(
        edges + [(complaint[:2],) for complaint in complaints]
    )
    expected = [
        (key[1], *reversed(min(group)), len(group)) for key, group in groups.items()
    ]
    assert_same_rows(incident_clusters(spark, source_dir).collect(), expected)


def assert_precedents(spark, source_dir: str) -> None:
    sql = """SELECT id, lower(status), coalesce(lower(description), '')
        FROM complaints WHERE deleted_at IS NULL"""
    rows = query(source_dir, sql)
    tokens = {key: set(re.findall("[a-z]+", text)) for key, _, text in rows}
    resolved_ids = {
        key for key, status, _ in rows if status == "selesai" and tokens[key]
    }
    unresolved_ids = {
        key for key, status, _ in rows if status not in ("selesai", "ditolak")
    }

    def jaccard_similarity(left_id: str, right_id: str) -> float:
        return len(tokens[left_id] & tokens[right_id]) / len(
            tokens[left_id] | tokens[right_id]
        )

    matches_by_id = {key: {} for key in unresolved_ids}
    for key, precedent_id, score in similar_resolved_complaints(
        spark, source_dir
    ).collect():
        assert precedent_id in resolved_ids and precedent_id not in matches_by_id[key]
        assert score == jaccard_similarity(key, precedent_id) >= 0.7
        matches_by_id[key][precedent_id] = score
    assert all(len(matches) <= 3 for matches in matches_by_id.values())

    best_scores = {
        key: max((jaccard_similarity(key, r) for r in resolved_ids), default=0)
        for key in unresolved_ids
    }
    matchable_ids = [key for key in unresolved_ids if best_scores[key] >= 0.7]
    score_gaps = [
        best_scores[key] - max(matches_by_id[key].values(), default=0)
        for key in matchable_ids
    ]
    assert sum(gap <= 0.05 for gap in score_gaps) >= 0.97 * len(matchable_ids)


def test_precedents(spark, source_dir):
    assert_precedents(spark, source_dir)


def test_many_near_duplicates_match_a_single_precedent(spark, as_if_huge, tmp_path):
    text = "the street lamp at the corner of our lane has been dark for many weeks"
    suffixes = ("".join(letters) for letters in combinations("bcdfgjkmpqvxz", 4))
    complaints = [
        {"id": suffix, "description": f"{text} {suffix}"} for suffix in suffixes
    ]
    complaints += [{"id": f"copy{n}", "description": text.upper()} for n in range(300)]
    complaints += [{"id": "precedent", "description": text, "status": "Selesai"}]
    assert_precedents(spark, write_source_tables(tmp_path, complaints=complaints))


def test_inexact_match_recall_stays_high_when_most_matches_are_exact(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["".join(letters) for letters in combinations("bcdfgjkmpqvxz", 2)]
    common_tokens = vocabulary[:20]
    optional_tokens = vocabulary[20:50]
    resolved = [rng.sample(range(30), 10) for _ in range(20_000)]
    random_probes = [rng.sample(range(30), 10) for _ in range(300)]

    def make_complaint(key: str, indices: list[int], status: str | None = None) -> dict:
        text = " ".join(common_tokens + [optional_tokens[index] for index in indices])
        return {"id": key, "description": text, "status": status}

    complaints = [
        make_complaint(f"r{n}", indices, "Selesai")
        for n, indices in enumerate(resolved)
    ]
    complaints += [
        make_complaint(str(n), indices)
        for n, indices in enumerate(random_probes + resolved[:3000])
    ]
    scores = similar_resolved_complaints(
        spark, write_source_tables(tmp_path, complaints=complaints)
    )
    scores = dict(scores.groupBy("complaint_id").max("similarity").collect())

    masks = [(1 << np.array(sets)).sum(axis=1) for sets in (random_probes, resolved)]
    max_overlap = np.bitwise_count(masks[0][:, None] & masks[1]).max(axis=1)
    best_scores = (20 + max_overlap) / (40 - max_overlap)
    assert (
        np.mean(
            [
                best_scores[n] - scores.get(str(n), 0) <= 0.05
                for n in range(len(random_probes))
            ]
        )
        > 0.96
    )
    assert all(scores[str(len(random_probes) + n)] == 1 for n in range(3000))
