"""Streaming jobs that maintain tables from the change data capture (CDC) feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from casemart.catalog import job
from casemart.functions.times import seconds_between
from casemart.history.daily import ComplaintHistory
from casemart.runtime import cached
from casemart.sources.schemas import BOOLEAN, FLOAT, SCHEMAS, build_schema
from casemart.streaming.base import StreamJob
from casemart.streaming.logs import DeduplicatedLog


class HistoryStream(StreamJob):
    """Maintains the complaint history, rewriting only the date partitions each batch affects."""

    inputs = ("complaint_changes",)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            ComplaintHistory(self.spark, self.output_dir).merge(batch)

    def result(self) -> DataFrame:
        return ComplaintHistory(self.spark, self.output_dir).read(date.min)


class ChangeLogStream(StreamJob):
    """Logs each full row version exactly once, along with its capture lag."""

    inputs = ("complaint_changes",)

    @property
    def log(self) -> DeduplicatedLog:
        lag_schema = build_schema(lag_seconds=FLOAT, after_day_end=BOOLEAN)
        schema = StructType([*SCHEMAS["complaint_changes"], *lag_schema])
        path = f"{self.output_dir}/change_log"
        return DeduplicatedLog(
            self.spark, path, schema, key="change_id", time="captured_at"
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.withColumns(
            {
                "lag_seconds": seconds_between("updated_at", "captured_at"),
                "after_day_end": to_date("captured_at") > to_date("updated_at"),
            }
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.log.append(self.log.unseen(batch, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


@job
def stream_dim_complaints(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    replay: bool = False,
) -> DataFrame:
    """Maintain the complaint history from the change feed, including late-arriving changes."""
    return HistoryStream(spark, output_dir).run(source_dir, every, replay)


@job
def stream_change_log(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    replay: bool = False,
) -> DataFrame:
    """Write the deduplicated change feed, flagging versions captured after their update date."""
    versions = ChangeLogStream(spark, output_dir).run(source_dir, every, replay)
    return versions.select(
        "change_id",
        "id",
        "status",
        "updated_at",
        "captured_at",
        "lag_seconds",
        "after_day_end",
    )
