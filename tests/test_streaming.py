"""Tests that streaming output is unaffected by arrival order or a mid-batch failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from casemart.catalog import find_jobs
from casemart.defaults import CORPUS_START_DATE
from casemart.replies.corpus import corpus_from_feed
from casemart.replies.models import LengthLimitedModel, digest_model
from casemart.sources.schemas import SCHEMAS
from casemart.sources.tables import read_table
from casemart.streaming import check_sql
from casemart.streaming.base import StreamJob
from casemart.streaming.changes import ChangeLogStream, HistoryStream
from casemart.streaming.counters import CountersStream
from casemart.streaming.deadlines import DeadlineStream
from casemart.streaming.intake import IngestionStream
from casemart.streaming.replies import RepliesStream, stream_draft_replies
from casemart.streaming.steps import (
    ComplaintStateStream,
    HourlyStepsStream,
    stream_hourly_steps,
)
from casemart.warehouse.stores import SnapshotTable
from casemart.warehouse.validation import LoadRefused
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_dataframe,
    query,
    record_model_calls,
    collect_sorted_rows,
    run_ahead,
)

STREAMING_JOBS = {
    name: job for name, job in find_jobs().items() if name.startswith("stream_")
}


def write_to_inbox(inbox: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        table_dir = inbox / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(inbox)


def run_with_batch_replay(stream: StreamJob, source_dir: str, inbox) -> None:
    """Stream out-of-order rows in two halves, failing the second between write and commit to force a replay."""

    def write_half(half_index: int) -> None:
        for name in stream.inputs:
            source_table = pq.read_table(f"{source_dir}/{name}.parquet")
            table_dir = inbox / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                source_table.take(list(range(half_index, len(source_table), 2))),
                table_dir / f"{half_index}.parquet",
            )

    original_store = stream.store

    def store_and_crash(batch, batch_id):
        original_store(batch, batch_id)
        raise RuntimeError("power cut")

    write_half(0)
    stream.follow(str(inbox)).awaitTermination()
    write_half(1)
    stream.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream.follow(str(inbox)).awaitTermination()
    stream.store = original_store
    stream.follow(str(inbox)).awaitTermination()


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (ComplaintStateStream, "STREAM_COMPLAINT_STATE"),
        (HourlyStepsStream, "STREAM_HOURLY_STEPS"),
        (CountersStream, "STREAM_STATUS_COUNTERS"),
        (HistoryStream, "STREAM_DIM_COMPLAINTS"),
        (DeadlineStream, "STREAM_VERIFICATION_DEADLINE"),
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, kind, sql):
    stream = kind(spark)
    run_with_batch_replay(stream, awkward_dir, tmp_path)
    assert_matches_sql(stream.result(), awkward_dir, getattr(check_sql, sql))


def test_change_log_deduplicates_identical_versions(spark, awkward_dir, tmp_path):
    stream = ChangeLogStream(spark)
    run_with_batch_replay(stream, awkward_dir, tmp_path)
    versions_df = stream.result().drop("lag_seconds", "after_day_end")
    assert_matches_sql(
        versions_df, awkward_dir, "SELECT DISTINCT * FROM complaint_changes"
    )


def test_model_is_called_once_per_complaint(spark, awkward_dir, tmp_path):
    corpus = corpus_from_feed(
        read_table(spark, awkward_dir, "complaint_changes"), CORPUS_START_DATE
    )
    model, get_calls = record_model_calls(digest_model, tmp_path / "calls")
    stream = RepliesStream(spark, corpus, model)
    run_with_batch_replay(stream, awkward_dir, tmp_path)

    sql = check_sql.STREAM_DRAFT_REPLIES
    assert_matches_sql(stream.result().drop("requested_at", "error"), awkward_dir, sql)
    complaint_ids = query(
        awkward_dir, f"SELECT DISTINCT id_complaint FROM ({sql}) WHERE complaint <> ''"
    )
    assert len(get_calls()) == len(complaint_ids)


def test_ingestion_counts_match_output_tables(spark, awkward_dir, tmp_path):
    stream = IngestionStream(spark)
    run_with_batch_replay(stream, awkward_dir, tmp_path)
    assert_matches_sql(stream.result(), awkward_dir, check_sql.STREAM_STAGED_INTAKE)
    for subdir, count_col in [("landing", "appended"), ("quarantine", "quarantined")]:
        reader = spark.read.schema("file_path string").option(
            "recursiveFileLookup", True
        )
        stored_counts_df = (
            reader.parquet(f"{stream.output_dir}/{subdir}").groupBy("file_path").count()
        )
        reported_counts_df = stream.result().filter(col(count_col) > 0)
        assert collect_sorted_rows(stored_counts_df) == collect_sorted_rows(
            reported_counts_df, "file_path", count_col
        )
    admins_df = spark.read.parquet(f"{stream.output_dir}/landing/dim_admins")
    assert dict(admins_df.dtypes)["is_super_admin"] == "boolean"


def test_job_with_output_dir_resumes_from_checkpoint(spark, tmp_path):
    table_dir = tmp_path / "complaint_processes.parquet"
    table_dir.mkdir()
    for run_number in (1, 2):
        step_table = make_arrow_table("complaint_processes", [{"id": run_number}])
        pq.write_table(step_table, table_dir / f"{run_number}.parquet")
        hourly_df = stream_hourly_steps(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
        assert collect_sorted_rows(hourly_df, "status", "steps") == [
            ("unknown", run_number)
        ]
    assert list((tmp_path / "out").rglob("*.changelog"))
    with pytest.raises(LoadRefused, match="another source"):
        stream_hourly_steps(
            spark, str(tmp_path), output_dir=str(tmp_path / "out"), replay=True
        )


@pytest.fixture(scope="module")
def followed(request, spark, awkward_dir, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("followed")

    def run_twice_and_verify(name: str) -> None:
        session = spark.newSession()
        STREAMING_JOBS[name](session, awkward_dir, str(output_root / name))
        result_df = STREAMING_JOBS[name](session, awkward_dir, str(output_root / name))
        assert_matches_sql(result_df, awkward_dir, getattr(check_sql, name.upper()))

    with run_ahead(request, run_twice_and_verify) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_single_file_sources_are_processed_once(request, followed, name):
    followed[request.node.name].result()


def test_hourly_steps_rejects_snapshot_source_to_avoid_double_counting(spark, tmp_path):
    name = "complaint_processes"
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/{name}.parquet", SCHEMAS[name])
    snapshot_table.replace(make_dataframe(spark, name, {"id": 1}))
    with pytest.raises(LoadRefused, match="count twice"):
        stream_hourly_steps(spark, str(tmp_path), str(tmp_path / "out"))


def test_pending_request_is_retried_after_model_outage(spark, tmp_path):
    changes = [{"change_id": 1, "id": "C-a", "description": "a hole"}]
    inbox = write_to_inbox(tmp_path / "inbox", complaint_changes=changes)
    for model, expect_reply in [
        (LengthLimitedModel(digest_model, 0), False),
        (digest_model, True),
    ]:
        request = {
            "request_id": int(expect_reply),
            "id_complaint": "C-b" if expect_reply else "C-a",
        }
        write_to_inbox(tmp_path / "inbox", reply_requests=[request])
        replies_df = stream_draft_replies(
            spark, inbox, str(tmp_path / "out"), model=model
        )
        (row,) = replies_df.filter("request_id = 0").collect()
        assert (row.reply is not None) == expect_reply


def test_deadlines_expire_with_or_without_new_data(spark, tmp_path):
    def run_and_get_verdicts(now: str) -> list[str]:
        stream = DeadlineStream(spark, str(tmp_path / "out"), clock=lambda: at(now))
        stream.run(str(tmp_path / "inbox"))
        return [
            row[1]
            for row in collect_sorted_rows(
                stream.verdicts.read(), "complaint_id", "verdict"
            )
        ]

    complaints = [{"id": key, "created_at": at(f"2024-06-0{key}")} for key in "123"]
    write_to_inbox(
        tmp_path / "inbox", complaints=complaints[:2], complaint_processes=[]
    )
    assert run_and_get_verdicts("2024-06-03") == ["waiting", "waiting"]
    write_to_inbox(tmp_path / "inbox", complaints=complaints[2:])
    assert run_and_get_verdicts("2024-06-04") == ["missed", "waiting", "waiting"]
    assert run_and_get_verdicts("2024-06-05") == ["missed", "missed", "waiting"]
