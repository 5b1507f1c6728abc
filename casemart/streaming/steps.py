"""Streaming aggregations over complaint process steps.

Steps can arrive days late and must still be counted, so these aggregations have no watermark. Their
state is one row per complaint or hour, and each micro-batch writes only the rows it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from casemart.catalog import job
from casemart.functions.times import hour_start
from casemart.functions.vocabulary import is_deleted, status_label
from casemart.plans.status_log import (
    closed_at,
    last_step,
    aggregate_by_complaint,
    process_time,
    verified_at,
)
from casemart.sources.schemas import FLOAT, INTEGER, TEXT, TIMESTAMP, build_schema
from casemart.streaming.base import StreamJob
from casemart.warehouse.stores import REVISION, KeyedTable


class _StepAggregate(StreamJob):
    inputs = ("complaint_processes",)
    output_mode = "update"
    counts_every_row = True
    table: KeyedTable

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop(REVISION)


class ComplaintStateStream(_StepAggregate):
    """Tracks the step count, latest status and processing time per complaint."""

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            complaint_id=TEXT,
            steps=INTEGER,
            latest_status=TEXT,
            latest_at=TIMESTAMP,
            process_time=FLOAT,
        )
        path = f"{self.output_dir}/complaint_state"
        return KeyedTable(self.spark, path, schema, ("complaint_id",))

    def transform(self, steps_df: DataFrame) -> DataFrame:
        state_df = aggregate_by_complaint(
            steps_df,
            count("*").alias("steps"),
            last_step("status"),
            verified_at(),
            closed_at(),
        )
        return state_df.select(
            "complaint_id",
            "steps",
            col("last_step.status").alias("latest_status"),
            col("last_step.created_at").alias("latest_at"),
            process_time().alias("process_time"),
        )


class HourlyStepsStream(_StepAggregate):
    """Counts steps per clock hour and status."""

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            hour_start=TIMESTAMP,
            status=TEXT,
            steps=INTEGER,
            deleted_steps=INTEGER,
            last_step_at=TIMESTAMP,
        )
        path = f"{self.output_dir}/hourly_steps"
        return KeyedTable(self.spark, path, schema, ("hour_start", "status"))

    def transform(self, steps_df: DataFrame) -> DataFrame:
        return steps_df.groupBy(
            hour_start("created_at").alias("hour_start"), status_label().alias("status")
        ).agg(
            count("*").alias("steps"),
            count_if(is_deleted()).alias("deleted_steps"),
            F.max("created_at").alias("last_step_at"),
        )


@job
def stream_complaint_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    replay: bool = False,
) -> DataFrame:
    """Update each complaint's latest status and processing time as its steps arrive."""
    return ComplaintStateStream(spark, output_dir).run(source_dir, every, replay)


@job
def stream_hourly_steps(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    replay: bool = False,
) -> DataFrame:
    """Count incoming steps per hour and status for live activity monitoring."""
    return HourlyStepsStream(spark, output_dir).run(source_dir, every, replay)
