"""Monitor whether each new complaint is verified or rejected by its deadline."""

from collections.abc import Callable
from datetime import datetime, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from casemart.catalog import job
from casemart.defaults import SNAPSHOT_TIME
from casemart.functions.times import timestamp_literal
from casemart.functions.vocabulary import REJECTED, VERIFICATION, has_status
from casemart.operators.joins import lookup_join
from casemart.runtime import cached
from casemart.sources.schemas import INTEGER, TEXT, TIMESTAMP, build_schema
from casemart.streaming.base import StreamJob
from casemart.warehouse.stores import KeyedTable, SnapshotTable

DEADLINE = timedelta(hours=48)

CHECKS_SCHEMA = build_schema(complaint_id=TEXT, checked_at=TIMESTAMP, step_id=INTEGER)
FILINGS_SCHEMA = build_schema(
    complaint_id=TEXT, filed_at=TIMESTAMP, checked_at=TIMESTAMP, step_id=INTEGER
)
VERDICTS_SCHEMA = build_schema(
    complaint_id=TEXT,
    filed_at=TIMESTAMP,
    checked_at=TIMESTAMP,
    step_id=INTEGER,
    verdict=TEXT,
)


class DeadlineStream(StreamJob):
    """Maintains one deadline verdict per complaint as of `clock`: `met`, `missed` or `waiting`.

    A stream-stream join without a watermark would keep every step in state indefinitely and send
    all of a complaint's steps to one task. Instead, each complaint retains only its first on-time
    check (a verification or rejection step), and a step is buffered only if it arrives before its
    complaint. Batch writes are idempotent. Waiting complaints are also stored in a separate table,
    so overdue ones can be found without a full scan.
    """

    inputs = ("complaints", "complaint_processes")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        clock: Callable[[], datetime] = lambda: SNAPSHOT_TIME,
    ):
        super().__init__(spark, output_dir)
        base_dir = self.output_dir
        key_col = "complaint_id"
        self.verdicts = KeyedTable(
            spark, f"{base_dir}/verdicts", VERDICTS_SCHEMA, (key_col,)
        )
        self.early_checks = KeyedTable(
            spark, f"{base_dir}/early_checks", CHECKS_SCHEMA, (key_col, "step_id")
        )
        self.waiting = SnapshotTable(spark, f"{base_dir}/waiting", FILINGS_SCHEMA)
        self.clock, self.writing = clock, Lock()

    def transform(self, complaints: DataFrame, steps: DataFrame) -> DataFrame:
        checks = steps.filter(
            isnotnull("complaint_id") & has_status(VERIFICATION, REJECTED)
        )
        return complaints.selectExpr(
            "id AS complaint_id", "created_at AS filed_at"
        ).unionByName(
            checks.selectExpr(
                "complaint_id", "created_at AS checked_at", "id AS step_id"
            ),
            allowMissingColumns=True,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self.writing, cached(batch):
            new_filings = batch.filter(isnotnull("filed_at"))
            known_filings = new_filings.union(
                self.verdicts.read(matching=batch).select(*FILINGS_SCHEMA.names)
            )
            buffered_checks = self.early_checks.read(
                matching=new_filings.select("complaint_id")
            )
            checks = batch.filter(isnotnull("step_id")).select(*CHECKS_SCHEMA.names)
            checks = checks.union(buffered_checks.select(*CHECKS_SCHEMA.names))
            filing_times = known_filings.select("complaint_id", "filed_at")
            joined_df = lookup_join(
                checks, filing_times, "complaint_id", "left", spread_by="step_id"
            )
            with cached(joined_df):
                unmatched_checks = joined_df.filter(isnull("filed_at")).distinct()
                self.early_checks.upsert(
                    unmatched_checks, self.early_checks.next_revision()
                )
                filed_at = col("filed_at")
                is_on_time = col("checked_at").between(
                    filed_at, filed_at + lit(DEADLINE)
                )
                self._decide(known_filings.unionByName(joined_df.filter(is_on_time)))

    def pass_time(self) -> None:
        with self.writing:
            overdue_df = self._waiting().filter(self._is_overdue())
            if not overdue_df.isEmpty():
                self._decide(overdue_df)

    def result(self) -> DataFrame:
        return self.verdicts.read().select(
            "complaint_id", "step_id", "checked_at", "verdict"
        )

    def _decide(self, candidates: DataFrame) -> None:
        """Upsert verdicts for `candidates` and overdue complaints; refresh the waiting table."""
        waiting_df = self._waiting()
        is_overdue = self._is_overdue()
        first_check = F.min(when(isnotnull("step_id"), struct("checked_at", "step_id")))
        earliest_checks = (
            candidates.union(waiting_df.filter(is_overdue))
            .groupBy("complaint_id")
            .agg(F.max("filed_at").alias("filed_at"), first_check.alias("first"))
            .select("complaint_id", "filed_at", "first.*")
        )
        verdict = when(isnotnull("step_id"), "met").when(is_overdue, "missed")
        revision = self.verdicts.next_revision()
        self.verdicts.upsert(
            earliest_checks.withColumn("verdict", verdict.otherwise("waiting")),
            revision,
        )

        updated_df = self.verdicts.changed_by(revision)
        unchanged_df = waiting_df.join(updated_df, "complaint_id", "left_anti")
        self.waiting.replace(unchanged_df.union(_get_waiting_filings(updated_df)))

    def _waiting(self) -> DataFrame:
        if self.waiting.exists():
            return self.waiting.read()
        return _get_waiting_filings(self.verdicts.read())

    def _is_overdue(self) -> Column:
        return col("filed_at") < timestamp_literal(self.clock() - DEADLINE)


def _get_waiting_filings(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("verdict = 'waiting'").select(*FILINGS_SCHEMA.names)


@job
def stream_verification_deadline(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    closing_time: datetime | None = None,
    replay: bool = False,
) -> DataFrame:
    """Flag the complaints that were neither verified nor rejected within 48 hours.

    Deadlines are evaluated as of `closing_time`. It defaults to wall-clock time if `every` is set,
    and otherwise to `SNAPSHOT_TIME`, the time up to which the source tables are complete.
    """

    def get_as_of_time() -> datetime:
        return closing_time or (datetime.now() if every else SNAPSHOT_TIME)

    return DeadlineStream(spark, output_dir, get_as_of_time).run(
        source_dir, every, replay
    )
