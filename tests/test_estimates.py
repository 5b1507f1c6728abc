"""Test sketch error bounds, and check outcome probabilities against a long-run Markov chain."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from casemart.functions.check_sql import POSTCODE
from casemart.functions.vocabulary import OPEN_STATUSES, STATUSES
from casemart.replies.requests import approx_frequent_requests
from casemart.reports.check_sql import RECOGNIZED_STEPS, moves
from casemart.reports.moves import WAIT_QUANTILES, approx_wait_quantiles
from casemart.reports.odds import status_outcome_odds
from casemart.reports.volume import approx_distinct_reporters
from tests.support import assert_same_rows, get_data_dir, query, write_source_tables


@pytest.fixture(params=["sample", "awkward", "empty"])
def source_dir(request) -> str:
    if request.param == "sample":
        return get_data_dir("sf0.1")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_reporters(spark, source_dir):
    sql = "SELECT created_at::DATE, list(user_id) FROM complaints WHERE user_id NOTNULL GROUP BY 1"
    users_by_day = dict(query(source_dir, sql))
    estimates = approx_distinct_reporters(spark, source_dir).collect()
    assert sorted(row.report_date for row in estimates) == sorted(users_by_day)
    for day, complaint_count, daily_estimate, trailing_estimate in estimates:
        trailing_users = {
            user
            for d in users_by_day
            if 0 <= (day - d).days < 28
            for user in users_by_day[d]
        }
        assert complaint_count == len(users_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(users_by_day[day])), rel=0.03, abs=2
        )
        assert trailing_estimate == pytest.approx(len(trailing_users), rel=0.03, abs=2)


def test_wait_quantiles(spark, source_dir):
    sql = f"""SELECT date_trunc('month', created_at)::DATE, from_status, list(hours ORDER BY hours)
        FROM {moves("complaint_processes")} GROUP BY ALL"""
    exact_waits = {
        (month, status): waits for month, status, waits in query(source_dir, sql)
    }
    estimates = approx_wait_quantiles(spark, source_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_waits)
    for row in estimates:
        waits = exact_waits[row[:2]]
        assert row.waits == len(waits)
        for column, quantile in WAIT_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * len(waits)), 1)
            max_rank = min(math.ceil((quantile + 0.002) * len(waits)) + 1, len(waits))
            assert waits[min_rank - 1] <= row[column] <= waits[max_rank - 1]


def assert_frequent_requests(spark, source_dir: str) -> None:
    sql = "SELECT DISTINCT request_id, id_complaint FROM reply_requests WHERE id_complaint <> ''"
    counts = Counter(raw_id for _, raw_id in query(source_dir, sql))
    total = counts.total()
    estimates = approx_frequent_requests(spark, source_dir).collect()
    assert {key for key, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for key, estimate, total_requests in estimates:
        assert counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= 0.001 * total
        assert total_requests == total


def test_frequent_requests(spark, source_dir):
    assert_frequent_requests(spark, source_dir)


def test_frequent_requests_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    ids = [f"once{n}" for n in range(150_000)]
    ids += [
        f"often{frequency}"
        for frequency in range(100, 500, 10)
        for _ in range(frequency)
    ]
    requests = [
        {"request_id": n, "id_complaint": raw_id} for n, raw_id in enumerate(ids)
    ]
    assert_frequent_requests(
        spark, write_source_tables(tmp_path, reply_requests=requests)
    )


def test_outcome_probabilities(spark, source_dir):
    sql = f"""SELECT any_value({POSTCODE}), list(s.status ORDER BY s.created_at, s.id)
        FROM {RECOGNIZED_STEPS} s JOIN complaints c ON c.id = s.complaint_id GROUP BY c.id"""
    transition_counts = defaultdict(lambda: np.zeros((5, 5)))
    for area, statuses in query(source_dir, sql):
        for src, dst in pairwise(statuses):
            transition_counts[area][STATUSES.index(src), STATUSES.index(dst)] += (
                src in OPEN_STATUSES
            )

    expected = []
    for area, matrix in transition_counts.items():
        totals = matrix.sum(axis=1)
        weights = matrix + np.diag(totals == 0)
        long_run_probs = np.linalg.matrix_power(
            weights / weights.sum(axis=1, keepdims=True), 2**14
        )
        for index, status in enumerate(OPEN_STATUSES):
            if totals[index]:
                expected.append(
                    (area, status, int(totals[index]), *long_run_probs[index, 3:])
                )
    assert_same_rows(status_outcome_odds(spark, source_dir).collect(), expected)


def test_paths_that_cycle_or_end_in_open_status_have_no_outcome(spark, tmp_path):
    pending, verification, in_progress, resolved, rejected = STATUSES
    status_paths = [
        ("00001", [pending, verification, pending, pending]),
        ("00002", [pending, in_progress]),
        ("00002", [pending, resolved]),
        ("00003", [verification, rejected]),
        ("00003", [verification, in_progress, in_progress]),
    ]
    complaints = [
        {"id": str(n), "address": area} for n, (area, _) in enumerate(status_paths)
    ]
    steps = [
        {"id": 10 * n + index, "complaint_id": str(n), "status": status}
        for n, (_, path) in enumerate(status_paths)
        for index, status in enumerate(path)
    ]
    source_dir = write_source_tables(
        tmp_path, complaints=complaints, complaint_processes=steps
    )
    assert sorted(status_outcome_odds(spark, source_dir).collect()) == [
        ("00001", pending, 2, 0.0, 0.0),
        ("00001", verification, 1, 0.0, 0.0),
        ("00002", pending, 2, 0.5, 0.0),
        ("00003", in_progress, 1, 0.0, 0.0),
        ("00003", verification, 2, 0.0, 0.5),
    ]
