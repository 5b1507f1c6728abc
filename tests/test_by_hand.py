"""Test audits and reports against hand-computed results for ties, nulls and edge cases.

Timestamps are written as `MM-DD hh:mm` in 2024. Required timestamps default to `RUN_DATE_NOON`.
"""

from datetime import date

import pytest

from casemart.catalog import find_jobs
from tests.support import (
    RUN_DATE_NOON,
    assert_same_rows,
    at,
    run_ahead,
    write_source_tables,
)

JOBS = find_jobs()
PENDING = "Pending"
VERIFIED = "Verifikasi"
WORKED = "On Progress"
RESOLVED, REJECTED = "Selesai", "Ditolak"


def t(timestamp: str):
    return at(f"2024-{timestamp}")


def d(day: str) -> date:
    return t(day).date()


def complaint(key: str, created: str = "06-20 12:00", **values) -> dict:
    return {"id": key, "created_at": t(created), **values}


def log(*steps: tuple) -> list[dict]:
    """Build step rows from (complaint_id, status, created_at[, admin_id]), with IDs from 1."""
    columns = ("id", "complaint_id", "status", "created_at", "admin_id")
    return [
        dict(zip(columns, (n, *s[:2], t(s[2]), *s[3:]))) for n, s in enumerate(steps, 1)
    ]


def accounts(*phones: str | None) -> list[dict]:
    """Build one account row per synthetic phone number, with IDs from 1."""
    return [
        {"id": n, "name": f"n{n}", "telephone_number": p}
        for n, p in enumerate(phones, 1)
    ]


def versions(*rows: tuple) -> list[dict]:
    """Build change feed rows from (id, updated_at, values), with change IDs from 1."""
    return [
        {"change_id": n, "id": key, "updated_at": t(timestamp), **values}
        for n, (key, timestamp, values) in enumerate(rows, 1)
    ]


def case(expected: list[tuple], where: str = "true", **tables: list[dict]) -> tuple:
    return tables | {"complaint_processes": tables.get("steps", [])}, where, expected


CASES = {
    "status_mismatches": case(
        complaints=[
            complaint("case", status="SELESAI"),
            complaint("space", status="Selesai "),
            complaint("nulls"),
            complaint("empty", status=""),
            complaint("stepless", status=PENDING),
        ],
        steps=log(
            ("case", PENDING, "06-01"),
            ("case", RESOLVED, "06-01"),
            ("space", RESOLVED, "06-20 12:00"),
            ("nulls", None, "06-01"),
            ("empty", None, "06-21"),
        ),
        expected=[
            ("space", "Selesai ", RESOLVED, 3, RUN_DATE_NOON, False),
            ("empty", "", None, 5, t("06-21"), True),
        ],
    ),
    "feed_reconciliation": case(
        complaints=[
            complaint(key) for key in ("same", "late", "behind", "ahead", "other")
        ],
        complaint_changes=versions(
            ("same", "06-20 12:00", {"type": "outdated"}),
            ("same", "06-20 12:00", {}),
            ("late", "06-23", {}),
            ("behind", "06-19", {}),
            ("ahead", "06-22", {}),
            ("other", "06-20 12:00", {"address": ""}),
            ("purged", "06-01", {}),
        ),
        expected=[
            ("late", "missing_in_feed", RUN_DATE_NOON, None),
            ("behind", "feed_behind", RUN_DATE_NOON, t("06-19")),
            ("ahead", "feed_ahead", RUN_DATE_NOON, t("06-22")),
            ("other", "values_differ", RUN_DATE_NOON, RUN_DATE_NOON),
            ("purged", "missing_in_source", None, t("06-01")),
        ],
    ),
    "timestamp_anomalies": case(
        complaints=[complaint("a", "06-20 12:00:00.5", deleted_at=t("06-20 11:59"))],
        users=[{"id": 1, "deleted_at": RUN_DATE_NOON}],
        steps=log(("a", None, "06-20 12:00"), ("unknown", None, "01-01")),
        expected=[
            ("complaints", "a", "updated_before_created", 0.5),
            ("complaints", "a", "deleted_before_created", 60.5),
            ("complaint_processes", "1", "step_before_complaint", 0.5),
        ],
    ),
    "phone_rejects": case(
        users=accounts(
            None, "", " 08", "08\n", "08٣", f"00{2**63}", f"00{2**63 - 1}", "8"
        ),
        admins=accounts("+62-8"),
        expected=[
            ("users", 1, None, d("06-20"), "missing"),
            ("users", 2, "", d("06-20"), "missing"),
            ("users", 3, " 08", d("06-20"), "prefix"),
            ("users", 4, "08\n", d("06-20"), "not_digits"),
            ("users", 5, "08٣", d("06-20"), "not_digits"),
            ("users", 6, f"00{2**63}", d("06-20"), "overflow"),
            ("admins", 1, "+62-8", d("06-20"), "prefix"),
        ],
    ),
    "fact_dropped_rows": case(
        users=accounts(None),
        admins=accounts(None),
        complaints=[
            *(complaint(key, user_id=1) for key in ("a", "b", "c")),
            complaint("nobody's"),
        ],
        steps=log(
            ("a", None, "06-01", 1),
            ("a", None, "06-01", 9),
            ("b", None, "06-01"),
            ("C-c", None, "06-01"),
            ("nobody's", None, "06-01"),
        ),
        news=[{"id": 1, "admin_id": 1}, {"id": 2}],
        expected=[
            ("complaint_processes", "2", "no_admin"),
            ("complaint_processes", "3", "no_admin"),
            ("complaint_processes", "4", "no_complaint"),
            ("complaint_processes", "5", "no_user"),
            ("complaints", "b", "no_admin"),
            ("complaints", "c", "no_steps"),
            ("complaints", "nobody's", "no_user"),
            ("news", "2", "no_admin"),
        ],
    ),
    "fact_dimension_gaps": case(
        users=accounts("+62", None),
        admins=accounts(None, "08"),
        complaints=[complaint("a", user_id=1), complaint("C-a", user_id=1)],
        steps=log(
            ("a", None, "06-02", 1),
            ("a", None, "06-01", 2),
            ("C-a", None, "06-03", 2),
            ("a", None, "06-09", 9),
        ),
        expected=[
            ("dim_users", 1, 3, 2, t("06-03")),
            ("dim_admins", 1, 1, 1, t("06-02")),
        ],
    ),
    "repeat_submissions": case(
        complaints=[
            complaint("a", "06-01", user_id=1, description="Hole"),
            complaint("B", "06-01", user_id=1, description=" hole "),
            complaint("c", "06-02", user_id=1, description="hole"),
            complaint("d", "06-03 00:00:00.001", user_id=1, description="hole"),
            complaint("tab", "06-01", user_id=1, description="hole\t"),
            *(complaint(key, description="hole") for key in "wx"),
            *(complaint(key, user_id=1, description=" ") for key in "yz"),
        ],
        expected=[("a", "B", 1, 0.0), ("c", "a", 1, 86400.0)],
    ),
    "id_prefix_collisions": case(
        complaints=[
            *(complaint(key, user_id=1) for key in ("a", "C-a", "c-a", "C-A", "C-C-a")),
            *map(complaint, ("b", "C-b")),
        ],
        steps=log(("a", None, "06-01"), ("C-a", None, "06-01"), ("C-a", None, "06-01")),
        expected=[("C-a", "a", 2, 1, True), ("C-b", "b", 0, 0, False)],
    ),
    "source_profile": case(
        categories=[
            {"id": n, "name": name}
            for n, name in enumerate(["", None, "a", "A", "🚧🚧"])
        ],
        where="source_table = 'categories' OR column_name = 'title'",
        expected=[
            ("categories", "id", 5, 0, 5, None, None),
            ("categories", "name", 5, 1, 4, 1, 2),
            ("news", "title", 0, 0, 0, 0, None),
        ],
    ),
    "area_scorecard": case(
        complaints=[
            complaint("a", "06-02", address="x 12345", user_id=1, status="SELESAI"),
            complaint("b", "06-02", address="912345", user_id=1, status=REJECTED),
            complaint("c", address="12345 "),
        ],
        steps=log(
            ("a", VERIFIED, "06-01"),
            ("b", PENDING, "06-02"),
            ("b", WORKED, "06-02 03:00"),
        ),
        expected=[
            ("12345", 2, 1, 1, 1, 0.5, 2, 1.5),
            ("unknown", 1, 0, 0, 0, 0.0, 0, None),
        ],
    ),
    "area_spikes": case(
        complaints=[
            complaint(f"{area}{day}{n}", day, address=area, user_id=n % 2 or None)
            for area, day, count in [
                *(
                    ("11111", "06-01", 28),
                    ("11111", "06-15", 6),
                    ("22222", "06-14", 14),
                ),
                *(
                    ("22222", "06-15", 5),
                    ("33333", "06-15", 4),
                    ("nowhere", "06-15", 9),
                ),
            ]
            for n in range(count)
        ],
        expected=[("22222", d("06-15"), 5, 1.0, 1)],
    ),
    "top_liked_open_complaints": case(
        complaints=[
            *(complaint(key, type="Public") for key in "Zabcdefgh"),
            complaint("old", "06-01", type="public", total_likes=0),
            complaint("liked", type="public", total_likes=1, status="Selesai "),
            complaint("closed", type="public", total_likes=9, status="ditolak"),
            complaint(
                "deleted", type="public", total_likes=9, deleted_at=RUN_DATE_NOON
            ),
            complaint("private", type="private", total_likes=9),
        ],
        expected=[
            ("unknown", 1, "liked", 1, RUN_DATE_NOON),
            ("unknown", 2, "old", 0, t("06-01")),
            *(
                ("unknown", rank, key, 0, RUN_DATE_NOON)
                for rank, key in enumerate("Zabcdefg", 3)
            ),
        ],
    ),
    "star_step_extract": case(
        users=accounts("+62"),
        admins=[accounts("08")[0] | {"is_super_admin": 2}],
        complaints=[complaint("a", user_id=1)],
        complaint_changes=versions(
            ("a", "06-02", {"total_likes": 1}),
            ("a", "06-02", {"total_likes": 2, "type": ""}),
            ("a", "06-02 00:01", {"total_likes": 3}),
        ),
        steps=log(
            ("a", "", "06-01", 1), ("a", WORKED, "06-02", 1), ("a", WORKED, "06-02")
        ),
        expected=[
            (1, "C-a", None, t("06-01"), 1, None, 1, "n1", True, None, None),
            (2, "C-a", WORKED, t("06-02"), 1, None, 1, "n1", True, None, 2),
        ],
    ),
    "process_time_percentiles": case(
        complaints=[complaint(key) for key in "abc"],
        steps=log(
            ("a", VERIFIED, "05-31 23:59"),
            ("a", RESOLVED, "06-01 00:01"),
            ("b", REJECTED, "06-02"),
            ("b", VERIFIED, "06-06"),
            ("c", RESOLVED, "06-01"),
        ),
        expected=[(d("06-01"), "other", 2, 1, -1.5, -4, 1, 1)],
    ),
    "time_to_close_curve": case(
        complaints=[
            *(complaint(key, "06-20") for key in ("early", "twice", "open")),
            complaint("deleted", "06-20", deleted_at=t("06-21")),
        ],
        steps=log(
            ("early", RESOLVED, "06-01"),
            ("twice", REJECTED, "06-21"),
            ("twice", RESOLVED, "06-22"),
        ),
        expected=[
            ("other", 0, 4, 1, 0, 0.75),
            ("other", 1, 3, 1, 1, 0.5),
            ("other", 3, 1, 0, 1, 0.5),
        ],
    ),
    "status_transitions": case(
        steps=log(
            ("a", None, "06-02", 1),
            ("a", PENDING, "06-01", 1),
            ("a", "PENDING", "06-01", 2),
            ("a", PENDING, "06-01 03:00"),
            (None, PENDING, "06-01"),
            (None, PENDING, "06-02"),
        ),
        expected=[
            ("pending", "pending", 2, 1, 1, 1.5, 3.0),
            ("pending", "unknown", 1, 1, 0, 21.0, 21.0),
        ],
    ),
    "status_paths": case(
        steps=log(
            ("a", PENDING, "06-01"),
            ("a", "odd", "06-02"),
            ("a", PENDING, "06-03"),
            ("a", RESOLVED, "06-03"),
            ("a", RESOLVED, "06-04"),
            ("b", WORKED, "06-01"),
            ("c", None, "06-01"),
        ),
        expected=[("pending>selesai", 1, 0.5, 72.0), ("on progress", 1, 0.5, 0.0)],
    ),
    "reopened_complaints": case(
        steps=log(
            ("a", REJECTED, "06-01"),
            ("a", "odd", "06-01", 5),
            ("a", PENDING, "06-01", 6),
            ("a", RESOLVED, "06-02", 7),
            ("a", WORKED, "06-03"),
            ("b", PENDING, "06-01"),
            ("b", RESOLVED, "06-01"),
        ),
        expected=[("a", 2, t("06-01"), "ditolak", None, False)],
    ),
    "category_likes_monthly": case(
        categories=[{"id": 1, "name": "x"}, {"id": 2, "name": "x"}, {"id": 3}],
        news=[
            {
                "id": n,
                "category_id": category,
                "created_at": t(day),
                "total_likes": likes,
            }
            for n, (category, day, likes) in enumerate(
                [(1, "03-31", 4), (1, "05-31", None), (1, "06-01", 1), (2, "06-30", 1)]
                + [(3, "06-01", 2), (9, "06-01", 50)]
            )
        ],
        expected=[
            (d("03-01"), "x", 1, 4, 1.0, 1, None),
            (d("05-01"), "x", 1, 0, None, 1, None),
            (d("06-01"), "x", 2, 2, 0.5, 1, 2),
            (d("06-01"), "unknown", 1, 2, 0.5, 1, None),
        ],
    ),
    "top_news_per_category": case(
        categories=[{"id": 1}],
        admins=accounts(None),
        news=[
            *({"id": n, "category_id": 1} for n in range(4)),
            *(
                {"id": n, "category_id": 1, "total_likes": 0, "admin_id": n - 7}
                for n in (9, 8)
            ),
            {"id": 10, "category_id": 1, "total_likes": 5, "deleted_at": RUN_DATE_NOON},
        ],
        expected=[
            ("unknown", 1, 8, None, 0, "n1"),
            ("unknown", 2, 9, None, 0, None),
            *(("unknown", n + 3, n, None, None, None) for n in range(3)),
        ],
    ),
    "status_outcome_odds": case(
        complaints=[complaint(key) for key in "abc"],
        steps=log(
            *((key, PENDING, "06-01") for key in "aabc"),
            ("a", RESOLVED, "06-02"),
            ("b", RESOLVED, "06-02"),
            ("c", WORKED, "06-02"),
        ),
        expected=[("unknown", "pending", 4, 2 / 3, 0.0)],
    ),
    "admin_workload": case(
        admins=accounts(None, None),
        steps=log(
            ("a", RESOLVED, "06-10", 1),
            ("a", "Selesai ", "06-16 23:59", 1),
            (None, "DITOLAK", "06-11", 2),
            (None, None, "06-11 09:00", 2),
            ("a", None, "06-17", 2),
            ("a", None, "06-17", 9),
        ),
        expected=[
            (1, d("06-10"), "n1", 2, 1, 2, 1, 0, 0.5, 1),
            (2, d("06-10"), "n2", 2, 0, 1, 0, 1, 0.5, 1),
            (2, d("06-17"), "n2", 1, 1, 1, 0, 0, 1.0, 1),
        ],
    ),
    "user_scorecard": case(
        users=accounts(None, None),
        complaints=[
            complaint("Z", user_id=1, status=RESOLVED, total_likes=2),
            complaint("a", user_id=1, deleted_at=RUN_DATE_NOON),
            complaint("b", "06-01", user_id=1, status="ditolak"),
            complaint("zz", user_id=9),
        ],
        expected=[(1, 3, 1, 1, 1, 2, "Z", "a"), (2, 0, 0, 0, 0, 0, None, None)],
    ),
    "complaint_overview": case(
        complaints=[complaint("a"), complaint("stepless")],
        steps=log(
            ("a", VERIFIED, "06-05", 1),
            ("a", "odd", "06-05"),
            ("a", REJECTED, "06-02", 2),
        ),
        expected=[
            ("a", 3, "odd", None, t("06-05"), t("06-02"), t("06-05"), t("06-02"), -3),
            ("stepless", 0, *[None] * 7),
        ],
    ),
    "overdue_complaints": case(
        complaints=[
            *(complaint(key, "06-01") for key in ("a", "B", "edge", "just", "closed")),
            complaint("deleted", "06-01", deleted_at=RUN_DATE_NOON),
        ],
        steps=log(
            ("edge", PENDING, "06-16", 1),
            ("just", None, "06-15 23:59:59", 1),
            ("closed", PENDING, "06-02"),
            ("closed", RESOLVED, "06-02"),
        ),
        expected=[
            ("B", None, None, t("06-01"), 22, 1),
            ("a", None, None, t("06-01"), 22, 2),
            ("just", 1, None, t("06-15 23:59:59"), 8, 1),
        ],
    ),
    "status_backlog_daily": case(
        steps=log(
            ("a", PENDING, "06-01 23:59"),
            ("a", VERIFIED, "06-01 23:59"),
            ("a", RESOLVED, "06-03"),
            ("b", None, "06-03"),
            (None, PENDING, "06-09"),
        ),
        expected=[
            (d("06-01"), 0, 1, 0, 0, 0, 0),
            (d("06-02"), 0, 1, 0, 0, 0, 0),
            (d("06-03"), 0, 0, 0, 1, 0, 1),
        ],
    ),
    "settlement_funnel": case(
        complaints=[
            *(complaint(key, "06-16 23:59") for key in "ab"),
            complaint("c", "06-17"),
        ],
        steps=log(
            *(
                ("a", status, "06-18")
                for status in (VERIFIED, REJECTED, WORKED, RESOLVED)
            ),
            *(("b", status, "06-18") for status in (WORKED, VERIFIED, RESOLVED)),
        ),
        expected=[(d("06-10"), 2, 2, 1, 1, 1, 0.5), (d("06-17"), 1, 0, 0, 0, 0, 0.0)],
    ),
    "complaint_trend_daily": case(
        complaints=[complaint("a", "06-01", type="PUBLIC"), complaint("b", "06-08")],
        where="day(report_date) IN (2, 7, 8)",
        expected=[
            (d("06-02"), "public", 0, 1 / 2, None, 1),
            (d("06-07"), "public", 0, 1 / 7, None, 1),
            (d("06-08"), "public", 0, 0.0, -1, 1),
            (d("06-02"), "other", 0, 0.0, None, 0),
            (d("06-07"), "other", 0, 0.0, None, 0),
            (d("06-08"), "other", 1, 1 / 7, 1, 1),
        ],
    ),
    "complaint_cube": case(
        complaints=[
            complaint("a", "05-31", user_id=1, total_likes=3),
            complaint("b", "06-01", user_id=1, deleted_at=RUN_DATE_NOON),
        ],
        steps=log(("a", PENDING, "06-01"), ("a", None, "06-01")),
        where="visibility = 'other'",
        expected=[
            *((month, "other", "other", 1, 0, 1, 3) for month in ("2024-05", "all")),
            *((month, "other", "none", 1, 1, 1, 0) for month in ("2024-06", "all")),
            ("2024-05", "other", "all", 1, 0, 1, 3),
            ("2024-06", "other", "all", 1, 1, 1, 0),
            ("all", "other", "all", 2, 1, 1, 3),
        ],
    ),
    "dashboard_refresh": case(
        users=accounts(None, None),
        admins=accounts(None),
        complaints=[
            *(complaint(key, user_id=1) for key in ("quick", "slow", "open")),
            complaint("C-quick", user_id=2),
        ],
        steps=log(
            ("quick", VERIFIED, "06-01"),
            ("quick", RESOLVED, "06-01 09:00", 1),
            ("slow", VERIFIED, "06-01", 1),
            ("slow", REJECTED, "06-04", 1),
            ("open", VERIFIED, "06-01", 1),
            ("C-quick", PENDING, "06-01", 1),
        ),
        where="chart = 'process_days'",
        expected=[
            ("complaints", "process_days", label, "complaints", count)
            for label, count in [("0", 1.0), ("3", 1.0), ("no duration", 2.0)]
        ],
    ),
    "complaint_facts_as_of": case(
        users=[{"id": 1, "created_at": t("05-01")}],
        admins=[{"id": 1, "created_at": t("05-01")}],
        complaint_changes=versions(("a", "05-01", {"user_id": 1}), ("a", "06-01", {})),
        # The last step arrives late: it occurred before the as-of time but was recorded after it.
        steps=log(
            ("a", VERIFIED, "05-30", 1),
            ("a", WORKED, "06-01", 1),
            ("a", RESOLVED, "05-31", 1),
        ),
        expected=[(1, "C-a", 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, "a", t("06-01"))],
    ),
    "reply_follow_ups": case(
        complaints=[complaint("a"), complaint("C-idle")],
        reply_requests=[
            {"request_id": n, "id_complaint": raw_id}
            for n, raw_id in enumerate(["C-a", "C-idle", "c-idle", None])
        ],
        steps=log(("a", WORKED, "06-21 12:00"), ("C-idle", PENDING, "06-20 11:59")),
        expected=[
            (d("06-17"), "on progress", 1, 1, 24.0),
            (d("06-17"), "none", 1, 0, None),
            (d("06-17"), "unknown_id", 2, 0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run_job(name: str) -> list:
        tables, where, _ = CASES[name]
        return (
            JOBS[name](spark, write_source_tables(base_dir / name, **tables))
            .filter(where)
            .collect()
        )

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(request, results, name):
    assert_same_rows(results[request.node.name].result(), CASES[name][2])


def test_sorted_facts_orders_by_user_then_step(spark, awkward_dir):
    facts = JOBS["sorted_facts"](spark, awkward_dir).collect()
    keys = [(fact.user_id, fact.complaint_process_id) for fact in facts]
    assert keys == sorted(keys) != sorted(keys, key=lambda key: key[1])
