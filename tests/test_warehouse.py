"""Tests for warehouse tables: overwrite semantics, load validation and write atomicity."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from casemart.session import settings
from casemart.sources.schemas import INTEGER, TEXT, build_schema
from casemart.warehouse.layouts import DIM_STEPS
from casemart.warehouse.stores import DailyTable, KeyedTable, SnapshotTable
from casemart.warehouse.validation import LoadRefused
from tests.support import (
    at,
    list_data_files,
    inject_task_failure,
    make_dataframe,
    collect_sorted_rows,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 6, day) for day in (17, 18, 19))
KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INTEGER)


def steps(spark, day: date, *ids: int):
    rows = ({"id": step_id, "updated_at": at(f"{day} 23:59:59.999")} for step_id in ids)
    return make_dataframe(spark, "complaint_processes", *rows)


def stored(table: DailyTable) -> list[tuple]:
    return collect_sorted_rows(table.read(date.min), "id", "updated_date")


@pytest.fixture
def daily(spark, tmp_path) -> DailyTable:
    table = DailyTable(spark, str(tmp_path / "steps"), DIM_STEPS.schema)
    table.replace_days(steps(spark, MONDAY, 1).union(steps(spark, TUESDAY, 2)))
    return table


def test_load_overwrites_only_target_partition(spark, daily):
    tuesday_files = list_data_files(f"{daily.path}/updated_date={TUESDAY}")
    for _ in range(2):
        daily.load_day(MONDAY, steps(spark, MONDAY, 3, 4))
        assert stored(daily) == [(2, TUESDAY), (3, MONDAY), (4, MONDAY)]
    assert list_data_files(f"{daily.path}/updated_date={TUESDAY}") == tuesday_files


def test_empty_load_clears_target_partition(spark, daily):
    daily.load_day(MONDAY, steps(spark, MONDAY))
    assert stored(daily) == [(2, TUESDAY)]


def test_replace_days_clears_target_partitions_without_new_rows(spark, daily):
    daily.replace_days(steps(spark, WEDNESDAY, 5), covering=[TUESDAY, WEDNESDAY])
    assert stored(daily) == [(1, MONDAY), (5, WEDNESDAY)]


@pytest.mark.parametrize(
    ("column", "value", "reason"),
    [
        (
            "updated_at",
            "TIMESTAMP_NTZ '2024-06-18 00:00:00'",
            "updated_at is not on 2024-06-17",
        ),
        ("created_at", "CAST(NULL AS TIMESTAMP_NTZ)", "created_at is null"),
        ("id", "'seven'", "id is no bigint"),
    ],
)
def test_invalid_load_is_rejected_without_partial_writes(
    spark, daily, column, value, reason
):
    files_before = list_data_files(daily.path)
    with pytest.raises(LoadRefused, match=reason):
        daily.load_day(MONDAY, steps(spark, MONDAY, 7).withColumn(column, expr(value)))
    assert list_data_files(daily.path) == files_before


def test_read_requires_start_date_and_prunes_earlier_partitions(spark, daily):
    assert all(f"={TUESDAY}" in path for path in daily.read(TUESDAY).inputFiles())
    assert daily.read(WEDNESDAY).isEmpty()
    with pytest.raises(ValueError, match="needs a first day"):
        daily.read(None)
    with pytest.raises(FileNotFoundError):
        DailyTable(spark, f"{daily.path}-misspelt", daily.schema).read(MONDAY)


def test_failed_write_preserves_existing_rows(spark, daily, tmp_path):
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    snapshot_table = SnapshotTable(spark, str(tmp_path / "snapshot"), KEY_VALUE_SCHEMA)
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), KEY_VALUE_SCHEMA, ("key",))
    snapshot_table.replace(df)
    keyed_table.upsert(df, 0)
    for write in (
        lambda: snapshot_table.replace(inject_task_failure(df)),
        lambda: keyed_table.upsert(inject_task_failure(df), 1),
        lambda: daily.replace_day(MONDAY, inject_task_failure(steps(spark, MONDAY, 7))),
    ):
        with pytest.raises(PySparkException, match="lost"):
            write()
    assert (
        collect_sorted_rows(snapshot_table.read())
        == collect_sorted_rows(keyed_table.read(), "key", "value")
        == [("a", 1)]
    )
    assert keyed_table.next_revision() == 1
    assert stored(daily) == [(1, MONDAY), (2, TUESDAY)]


def test_snapshot_can_be_overwritten_with_empty_dataframe(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "with space"), KEY_VALUE_SCHEMA)
    assert not table.exists()
    table.replace(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    table.replace(table.read().filter("value > 1"))
    assert table.exists() and table.read().isEmpty()


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), KEY_VALUE_SCHEMA, ("key",), compact_every=3
    )
    batches = [["a", "b", None], ["a"], ["c", None], [], ["b", "d"], ["d"], ["e"]]
    expected_states = [{}]
    for revision, keys in enumerate(batches):
        table.upsert(
            spark.createDataFrame([(key, revision) for key in keys], KEY_VALUE_SCHEMA),
            revision,
        )
        expected_states.append(expected_states[-1] | dict.fromkeys(keys, revision))

    for before_revision, expected in enumerate(expected_states):
        assert (
            dict(collect_sorted_rows(table.read(before_revision), "key", "value"))
            == expected
        )
    assert collect_sorted_rows(table.changed_by(6)) == [("e", 6, 6)]
    assert all("layer=6" in path for path in table.read().inputFiles())
    lookup_keys_df = spark.createDataFrame(
        [("d",), ("d",), (None,), ("z",)], "key string"
    )
    assert collect_sorted_rows(
        table.read(before=6, matching=lookup_keys_df), "value"
    ) == [(2,), (5,)]


def test_point_lookup_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), KEY_VALUE_SCHEMA, ("key",))
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "hex(hash(id)) AS key", "id AS value"
    )
    table.upsert(df, 0)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = table.read(matching=df.filter("value = 7"))
        assert [row.value for row in result_df.collect()] == [7]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 20_000


def test_only_latest_revision_can_be_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), KEY_VALUE_SCHEMA, ("key",))
    for key, revision in [("a", 0), ("b", 1), ("c", 1)]:
        table.upsert(spark.createDataFrame([(key, 0)], KEY_VALUE_SCHEMA), revision)
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("c",)]
    for revision in (0, 3):
        with pytest.raises(ValueError, match="expects revision 2"):
            table.upsert(table.read(), revision)
