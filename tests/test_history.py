"""Merges rewrite only affected data, are idempotent, and recover from interruptions."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from casemart.history import merges
from casemart.history.daily import ComplaintHistory
from casemart.history.erasure import erase_deleted_personal_data
from casemart.history.merges import ComplaintStates, CurrentComplaints
from casemart.history.versions import build_validity_periods
from casemart.sources.tables import CHECKED_FILES
from casemart.warehouse.stores import DailyTable
from casemart.warehouse.validation import LoadRefused
from tests.support import (
    make_arrow_table,
    at,
    list_data_files,
    make_dataframe,
    collect_sorted_rows,
    write_source_tables,
)


def version(change_id: int, complaint_id: str, day_and_time: str, **values) -> dict:
    updated_at = at(f"2024-06-{day_and_time}")
    return {
        "change_id": change_id,
        "id": complaint_id,
        "updated_at": updated_at,
        **values,
    }


def changes(spark, *rows: dict):
    return make_dataframe(spark, "complaint_changes", *rows)


def steps(spark, *rows: tuple):
    columns = ("id", "complaint_id", "status", "created_at")
    return make_dataframe(
        spark, "complaint_processes", *(dict(zip(columns, row)) for row in rows)
    )


def test_late_change_rewrites_only_its_partition(spark, tmp_path):
    history = ComplaintHistory(spark, str(tmp_path))
    history.rebuild(
        changes(spark, version(1, "a", "01 10:00"), version(5, "a", "02 10:00"))
    )
    first_day_files = {
        path for path in list_data_files(tmp_path) if "2024-06-01" in path
    }
    late_df = changes(spark, version(4, "a", "02 09:00"), version(6, "C-a", "02 08:00"))
    for _ in range(2):
        history.merge(late_df)
        assert collect_sorted_rows(history.read(date.min), "change_id", "id") == [
            (n, "C-a") for n in (1, 5, 6)
        ]
    assert first_day_files and first_day_files < list_data_files(tmp_path)


def test_merge_recovers_from_interrupted_partition_swap(spark, tmp_path, monkeypatch):
    history = ComplaintHistory(spark, str(tmp_path))
    history.rebuild(changes(spark, version(1, "a", "01 10:00")))
    late_df = changes(spark, version(2, "b", "01 09:00"))

    def truncate_partition_and_crash(table, *_):
        late_df.limit(0).write.parquet(
            f"{table.path}/updated_date=2024-06-01", mode="overwrite"
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyTable, "_swap_days", truncate_partition_and_crash)
        history.merge(late_df)
    with pytest.raises(RuntimeError, match="may lack days"):
        history.read(date.min)
    history.merge(late_df)
    assert collect_sorted_rows(history.read(date.min), "change_id") == [(1,), (2,)]


def test_erasure_covers_old_versions_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    # The account and text values are synthetic.
    user = {
        "id": 1,
        "name": "secret",
        "telephone_number": "0800",
        "deleted_at": at("2024-06-20"),
    }
    feed = [
        version(1, "a", "01", description="secret"),
        version(2, "a", "02", deleted_at=at("2024-06-02")),
        version(3, "C-a", "01", description="twin"),
        version(4, "b", "03", address="secret", user_id=1),
        version(5, "c", "04", description="restored", deleted_at=at("2024-06-04")),
        version(6, "c", "05", description="restored", user_id=9),
    ]
    source_dir = write_source_tables(
        tmp_path / "source", users=[user], complaint_changes=feed
    )
    warehouse_dir = tmp_path / "warehouse"
    ComplaintHistory(spark, str(warehouse_dir)).rebuild(changes(spark, *feed))
    unaffected_files = {
        path
        for path in list_data_files(warehouse_dir)
        if "06-01" not in path and "06-03" not in path
    }

    stored_df = erase_deleted_personal_data(spark, source_dir, str(warehouse_dir))
    assert collect_sorted_rows(stored_df, "row_id", "erased", "description") == [
        *[(1, True, None), (1, True, None), (2, True, None), (3, False, "twin")],
        *[(4, True, None), (5, False, "restored"), (6, False, "restored")],
    ]
    files_after = list_data_files(warehouse_dir)
    assert unaffected_files < files_after
    assert not any(
        "secret" in str(pq.read_table(warehouse_dir / path).to_pylist())
        for path in files_after
    )
    erase_deleted_personal_data(spark, source_dir, str(warehouse_dir))
    assert list_data_files(warehouse_dir) == files_after


def test_merge_rejects_null_required_timestamp(spark, tmp_path):
    history = ComplaintHistory(spark, str(tmp_path))
    with pytest.raises(LoadRefused, match="created_at is null"):
        history.merge(changes(spark, version(1, "a", "01", created_at=None)))
    assert not list_data_files(tmp_path)


def test_periods_end_when_a_tracked_value_changes(spark):
    periods_df = build_validity_periods(
        changes(
            spark,
            version(1, "a", "01", status="Pending"),
            version(2, "a", "02", status="PENDING", total_likes=9),
            version(3, "a", "03"),
            version(3, "a", "03"),
            version(4, "a", "03", status="Pending"),
        )
    )
    assert collect_sorted_rows(
        periods_df, "period_no", "status", "valid_from", "valid_to", "versions"
    ) == [
        (1, "pending", at("2024-06-01"), at("2024-06-03"), 2),
        (2, None, at("2024-06-03"), at("2024-06-03"), 1),
        (3, "pending", at("2024-06-03"), None, 1),
    ]


def test_change_feed_merge_is_idempotent(spark):
    current = CurrentComplaints(spark)
    current.seed(
        make_dataframe(
            spark, "complaints", *({"id": key, "type": "old"} for key in "abc")
        )
    )
    feed_df = changes(
        spark,
        version(1, "a", "20 12:00", type="tied"),
        version(2, "b", "21"),
        version(3, "b", "20 13:00", type="outdated"),
        version(4, "d", "01", type="new"),
    )
    merged_rows = collect_sorted_rows(current.merge(feed_df), "id", "type", "action")
    assert merged_rows == [
        ("a", "old", "kept"),
        ("b", None, "updated"),
        ("c", "old", "kept"),
        ("d", "new", "inserted"),
    ]
    rerun_rows = collect_sorted_rows(current.merge(feed_df), "id", "type", "action")
    assert rerun_rows == [
        (key, complaint_type, "kept") for key, complaint_type, _ in merged_rows
    ]


def test_refresh_counts_steps_once_after_overlap_crash_or_rerun(spark, monkeypatch):
    first_step = (1, "a", "Selesai", at("2024-06-05"))
    overlapping_df = steps(
        spark, first_step, (2, "a", "Verifikasi", at("2024-06-01")), (3, "b", None)
    )
    states = ComplaintStates(spark)
    states.refresh(steps(spark, first_step))

    def crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merges, "replace_partition", crash)
        states.refresh(overlapping_df)

    columns = ("complaint_id", "steps", "latest_step_id", "action")
    for first_action, second_action in [("updated", "inserted"), ("kept", "kept")]:
        state_rows = collect_sorted_rows(states.refresh(overlapping_df), *columns)
        assert state_rows == [("a", 2, 1, first_action), ("b", 1, 3, second_action)]


def test_incremental_refresh_of_edited_steps_matches_full_rebuild(spark):
    steps_by_id = {
        1: (1, "a", "Verifikasi", at("2024-06-01")),
        2: (2, "a", "Selesai", at("2024-06-05")),
        3: (3, "b", "Selesai", at("2024-06-05")),
        4: (4, "c", "Pending", at("2024-06-05")),
    }
    states = ComplaintStates(spark)
    states.refresh(steps(spark, *steps_by_id.values()))
    for edits in (
        [(2, "a", "Ditolak", at("2024-06-05")), (4, "b", "Pending", at("2024-06-05"))],
        [(2, "a", "Pending", at("2024-05-01")), (5, "b", None, at("2024-06-09"))],
    ):
        steps_by_id |= {edit[0]: edit for edit in edits}
        refreshed_df = states.refresh(steps(spark, *edits)).drop("action")
        rebuilt_df = (
            ComplaintStates(spark)
            .refresh(steps(spark, *steps_by_id.values()))
            .drop("action")
        )
        assert collect_sorted_rows(refreshed_df) == collect_sorted_rows(rebuilt_df)


@pytest.mark.parametrize(
    "job, name, output",
    [
        (merges.complaints_upsert, "complaint_changes", "output_dir"),
        (merges.complaint_state_refresh, "complaint_processes", "output_dir"),
        (erase_deleted_personal_data, "users", "warehouse_dir"),
    ],
)
def test_rejects_source_when_one_part_file_is_missing_a_column(
    spark, awkward_dir, tmp_path, job, name, output
):
    output_kwargs = {output: str(tmp_path / "stored")}
    job(spark, awkward_dir, **output_kwargs)
    files_before = list_data_files(output_kwargs[output])
    for other_name in {"complaints", "complaint_changes"} - {name}:
        pq.write_table(
            make_arrow_table(other_name, []), tmp_path / f"{other_name}.parquet"
        )
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    table_dir = tmp_path / f"{name}.parquet"
    table_dir.mkdir()
    for invalid_index in range(3):
        for file_index in range(2 * CHECKED_FILES):
            part = (
                table.drop_columns("deleted_at")
                if file_index == invalid_index
                else table
            )
            pq.write_table(part[:1], table_dir / f"{file_index}.parquet")
        with pytest.raises(
            LoadRefused, match=f"/{invalid_index}.parquet has no column deleted_at"
        ):
            job(spark, str(tmp_path), **output_kwargs)
    assert list_data_files(output_kwargs[output]) == files_before
