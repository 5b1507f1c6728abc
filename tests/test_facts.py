"""Test the complaint and news fact tables against hand-computed results on small inputs."""

import pytest

from casemart.plans.complaint_facts import COUNTERS, build_complaint_facts
from casemart.plans.dimensions import build_dim_news
from casemart.plans.news_facts import build_news_facts
from tests.support import at, make_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def admins(spark):
    return make_dataframe(spark, "admins", {"id": 1}, {"id": 2})


def table(spark, name: str, columns: str, *rows: tuple):
    return make_dataframe(
        spark, name, *(dict(zip(columns.split(), row)) for row in rows)
    )


def test_complaint_facts(spark, admins):
    complaints_df = table(
        spark,
        "complaints",
        "id user_id type status deleted_at",
        ("C-a1", 1, "public", "Selesai"),
        ("C-Z2", 1, "private", "Ditolak", at("2024-01-14")),
        ("k3", 3, "Public", "Selesai"),
        ("C-stepless", 2, "public", "Pending"),
        ("C-stranger", 99, "private", "Pending"),
    )
    steps_df = table(
        spark,
        "complaint_processes",
        "id complaint_id admin_id status created_at",
        (1, "C-a1", 1, "Verifikasi", at("2024-01-10 23:59")),
        (2, "C-a1", 2, "Selesai", at("2024-01-11 00:01")),
        (3, "C-Z2", 1, "Ditolak", at("2024-01-10 08:00")),
        (4, "C-Z2", 1, "verifikasi", at("2024-01-12 08:00")),
        (5, "k3", 1, "Pending", at("2024-01-13 09:00")),
        (6, "k3", 99, "On Progress", at("2024-01-13 09:00")),
        (7, "C-stranger", 1, "Ditolak", at("2024-01-14 09:00")),
    )
    users_df = table(spark, "users", "id", (1,), (2,), (3,))
    facts_df = build_complaint_facts(complaints_df, steps_df, users_df, admins)

    assert set(collect_sorted_rows(facts_df, *COUNTERS)) == {(5, 1, 1, 1, 1, 1, 3, 2)}
    assert collect_sorted_rows(facts_df.drop(*COUNTERS)) == [
        (1, "C-Z2", 3, 1, -2.0, 1, 1, "C-Z2"),
        (1, "C-Z2", 4, 1, -2.0, 1, 1, "C-Z2"),
        (1, "C-a1", 1, 1, 1.0, 1, 1, "C-Z2"),
        (1, "C-a1", 2, 2, 1.0, 1, 1, "C-Z2"),
        (3, "C-k3", 5, 1, 0.0, 0, 1, "k3"),
    ]


@pytest.fixture(scope="module")
def news(spark):
    return table(
        spark,
        "news",
        "id admin_id category_id total_likes created_at",
        (1, 1, 1, 2, at("2024-01-01")),
        (2, 2, 4, 1, at("2024-01-02")),
        (3, 1, 2, 3, at("2024-01-03")),
        (4, 99, 3, 1, at("2024-01-09")),
        (5, 1, 77, None, at("2024-01-05")),
    )


def test_news_facts_group_and_break_ties_by_category_name(spark, news, admins):
    category_rows = enumerate(["alpha", "beta", "gamma", "alpha", "unused"], start=1)
    categories_df = table(spark, "categories", "id name", *category_rows)
    aggregates = ("gamma", 1, "beta", 3, at("2024-01-09"))
    keys = [(1, 1), (1, 3), (1, 5), (2, 2)]
    assert collect_sorted_rows(build_news_facts(news, categories_df, admins)) == [
        key + aggregates for key in keys
    ]
    assert collect_sorted_rows(build_dim_news(news, categories_df), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_news_facts_allow_null_category_name_and_likes(spark, news, admins):
    facts_df = build_news_facts(news, table(spark, "categories", "id", (77,)), admins)
    assert [row[2:6] for row in collect_sorted_rows(facts_df)] == [(None,) * 4] * 4


def test_news_facts_are_empty_without_categories(spark, news, admins):
    assert build_news_facts(news, make_dataframe(spark, "categories"), admins).isEmpty()
