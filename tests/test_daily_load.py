"""End-to-end tests for the daily job: reruns, validation failures, restarts and backfills."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from casemart.defaults import RUN_DATE
from casemart.plans import check_sql
from casemart.plans.daily import DailyJob, load_day
from casemart.plans.single_tables import dim_users
from casemart.sources import tables
from casemart.sources.schemas import SCHEMAS
from casemart.warehouse.layouts import (
    COMPLAINT_FACTS,
    DIM_STEPS,
    DIM_USERS,
    FACTS,
    LAYOUTS,
    NEWS_FACTS,
)
from casemart.warehouse.star import Warehouse
from casemart.warehouse.validation import LoadRefused
from tests.support import (
    assert_matches_sql,
    at,
    list_data_files,
    inject_task_failure,
    collect_sorted_rows,
    write_source_tables,
)

NEXT_DAY = RUN_DATE + timedelta(days=1)


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    return {
        layout: collect_sorted_rows(warehouse.read(layout, date.min))
        for layout in LAYOUTS
    }


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory) -> DailyJob:
    base_dir = tmp_path_factory.mktemp("daily")
    job = DailyJob.at(
        spark, awkward_dir, str(base_dir / "staging"), str(base_dir / "warehouse")
    )
    job.run(RUN_DATE)
    return job


def test_rerun_and_unstaged_run_produce_same_warehouse(spark, awkward_dir, loaded):
    initial_snapshot = snapshot_warehouse(loaded.warehouse)
    assert all(initial_snapshot.values())
    loaded.run(RUN_DATE)
    assert snapshot_warehouse(loaded.warehouse) == initial_snapshot
    unstaged_job = DailyJob.at(spark, awkward_dir)
    unstaged_job.run_unstaged(RUN_DATE)
    assert snapshot_warehouse(unstaged_job.warehouse) == initial_snapshot


@pytest.mark.parametrize(
    ("layout", "key"), [(COMPLAINT_FACTS, "user_id"), (NEWS_FACTS, "news_id")]
)
def test_staged_facts_are_sorted_and_omit_updated_at(loaded, layout, key):
    staged_dir = Path(loaded.staging.root, f"{RUN_DATE}/{layout.name}_{RUN_DATE}.csv")
    part_files = sorted(staged_dir.glob("part-*"))
    rows = [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    keys = [int(row[key]) for row in rows]
    assert keys == sorted(keys) and len(set(keys)) > 1
    assert "updated_at" not in rows[0]


def test_malformed_staged_file_leaves_all_tables_unchanged(loaded):
    files_before = list_data_files(loaded.warehouse.root)
    loaded.stage(NEXT_DAY, [NEWS_FACTS, DIM_STEPS])
    # Simulate a corrupt staged file.
    Path(loaded.staging.root, f"{NEXT_DAY}/users_{NEXT_DAY}.csv").write_text(
        "header\n1,cut\n"
    )
    with pytest.raises(LoadRefused, match="users"):
        load_day(loaded.staging, loaded.warehouse, NEXT_DAY)
    assert list_data_files(loaded.warehouse.root) == files_before


def test_load_rejects_source_with_missing_column(spark, loaded, awkward_dir, tmp_path):
    users = pq.read_table(f"{awkward_dir}/users.parquet").drop_columns(
        "telephone_number"
    )
    pq.write_table(users, f"{write_source_tables(tmp_path)}/users.parquet")
    files_before = list_data_files(loaded.warehouse.root)
    with pytest.raises(LoadRefused, match="no column telephone_number"):
        dim_users(spark, str(tmp_path), warehouse_dir=loaded.warehouse.root)
    assert list_data_files(loaded.warehouse.root) == files_before


def test_finds_every_file_with_missing_column(spark, awkward_dir, tmp_path):
    admins = pq.read_table(f"{awkward_dir}/admins.parquet")
    pq.write_table(admins, tmp_path / "whole.parquet")
    for column in admins.column_names:
        pq.write_table(admins.drop_columns(column), tmp_path / f"{column}.parquet")
    suspect_files = tables.find_suspect_files(spark, str(tmp_path), SCHEMAS["admins"])
    assert sorted(Path(uri).stem for uri in suspect_files) == sorted(
        admins.column_names
    )


@pytest.mark.parametrize("faulty", range(3))
def test_load_validates_every_file(
    spark, loaded, awkward_dir, tmp_path, monkeypatch, faulty
):
    monkeypatch.setattr(tables, "CHECKED_FILES", 1)
    users = pq.read_table(f"{awkward_dir}/users.parquet")
    table_dir = tmp_path / "users.parquet"
    table_dir.mkdir()
    for index in range(3):
        part = users.drop_columns("telephone_number") if index == faulty else users
        pq.write_table(part, table_dir / f"part {index}.parquet")
    files_before = list_data_files(loaded.warehouse.root)
    with pytest.raises(
        LoadRefused, match=f"{faulty}.parquet has no column telephone_number"
    ):
        dim_users(spark, str(tmp_path), warehouse_dir=loaded.warehouse.root)
    assert list_data_files(loaded.warehouse.root) == files_before

    pq.write_table(users, table_dir / f"part {faulty}.parquet")
    assert tables.read_for_load(spark, str(tmp_path), "users").count() == 3 * len(users)


def test_restart_runs_only_incomplete_loads(spark, awkward_dir, tmp_path, monkeypatch):
    job = DailyJob.at(spark, awkward_dir, warehouse_dir=str(tmp_path))
    job.run(RUN_DATE)
    original_load = Warehouse.load

    def failing_load(self, layout, day, df):
        original_load(
            self,
            layout,
            day,
            inject_task_failure(df) if (layout, day) == (NEWS_FACTS, NEXT_DAY) else df,
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(Warehouse, "load", failing_load)
        job.catch_up(RUN_DATE, NEXT_DAY)
    timestamps_df = (
        job.warehouse.facts(NEWS_FACTS).read().select("updated_at").distinct()
    )
    assert collect_sorted_rows(timestamps_df) == [(at("2024-06-20"),)]

    files_before = list_data_files(tmp_path)
    report_df = job.catch_up(RUN_DATE, NEXT_DAY).filter("action = 'loaded'")
    assert collect_sorted_rows(report_df, "destination", "load_date") == [
        ("facts.news_facts", NEXT_DAY)
    ]
    assert all(
        path.startswith("facts/news_facts")
        for path in list_data_files(tmp_path) ^ files_before
    )
    assert_matches_sql(
        job.warehouse.inventory(), awkward_dir, check_sql.inventory("2024-06-21")
    )


def test_backfill_preserves_newer_facts(spark, empty_dir, tmp_path):
    job = DailyJob.at(spark, empty_dir, warehouse_dir=str(tmp_path))
    job.run_unstaged(NEXT_DAY, FACTS)
    fact_files = list_data_files(tmp_path / "facts")
    job.catch_up(RUN_DATE, RUN_DATE)
    assert list_data_files(tmp_path / "facts") == fact_files
    assert job.warehouse.dimension(DIM_STEPS).days() == [RUN_DATE]


def test_strict_mode_fails_only_for_invalid_local_phone_on_run_date(spark, tmp_path):
    # The phone numbers are synthetic.
    users = [
        {"id": 1, "telephone_number": "08001"},
        {"id": 2, "telephone_number": "+628002"},
        {"id": 3, "telephone_number": None},
        {"id": 4, "telephone_number": "0800-4", "updated_at": at("2024-06-21")},
    ]
    source_dir = write_source_tables(tmp_path, users=users)
    assert collect_sorted_rows(
        dim_users(spark, source_dir, strict_phones=True), "id"
    ) == [(1,)]
    with pytest.raises(LoadRefused, match="1 local phone"):
        dim_users(spark, source_dir, NEXT_DAY, strict_phones=True)
