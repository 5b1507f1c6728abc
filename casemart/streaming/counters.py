"""Streaming aggregation of the eight service-wide counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from casemart.catalog import job
from casemart.history.versions import VERSION_ORDER
from casemart.plans.complaint_facts import (
    COUNTERS,
    complaint_counter_conditions,
    status_counter_conditions,
)
from casemart.plans.status_log import STEP_ORDER
from casemart.sources.schemas import INTEGER, TEXT, build_schema
from casemart.streaming.base import StreamJob
from casemart.warehouse.stores import (
    KeyedTable,
    partition_values,
    read_partitions,
    replace_partition,
)

COUNTER_COLUMNS = dict.fromkeys(COUNTERS, INTEGER)


class CountersStream(StreamJob):
    """Publishes the counters after every micro-batch.

    The streaming state holds each complaint's current contribution (0 or 1) to each counter. Each
    batch updates the totals incrementally, adding the new contributions of the changed complaints
    and subtracting their previous ones.
    """

    inputs = ("complaint_changes", "complaint_processes")
    output_mode = "update"

    @property
    def contributions(self) -> KeyedTable:
        schema = build_schema(complaint_id=TEXT, feed=TEXT, **COUNTER_COLUMNS)
        path = f"{self.output_dir}/contributions"
        return KeyedTable(self.spark, path, schema, ("complaint_id", "feed"))

    def transform(self, changes: DataFrame, steps: DataFrame) -> DataFrame:
        events = _to_events(
            changes, "changes", "id", VERSION_ORDER, complaint_counter_conditions()
        ).union(
            _to_events(
                steps, "steps", "complaint_id", STEP_ORDER, status_counter_conditions()
            )
        )
        latest_events = events.groupBy("complaint_id", "feed").agg(
            F.max("event").alias("event")
        )
        return latest_events.select("complaint_id", "feed", "event.*")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.contributions.upsert(batch, batch_id)
        updated_df = self.contributions.changed_by(batch_id)
        previous_df = self.contributions.read(before=batch_id, matching=updated_df)
        totals_and_deltas = (
            self._published([batch_id - 1] if batch_id else [])
            .union(updated_df.select(*COUNTERS))
            .union(previous_df.selectExpr(*(f"-{name}" for name in COUNTERS)))
        )
        totals = totals_and_deltas.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in COUNTERS)
        )
        replace_partition(totals, f"{self.output_dir}/counters", "batch", batch_id)

    def result(self) -> DataFrame:
        batch_ids = partition_values(self.spark, f"{self.output_dir}/counters", "batch")
        return self._published(sorted(map(int, batch_ids))[-1:])

    def _published(self, batch_ids: list[int]) -> DataFrame:
        path = f"{self.output_dir}/counters"
        return read_partitions(
            self.spark, path, build_schema(**COUNTER_COLUMNS), "batch", batch_ids
        )


def _to_events(
    df: DataFrame,
    feed: str,
    key_col: str,
    order_cols: tuple[str, str],
    conditions: dict[str, Column],
) -> DataFrame:
    """Convert each row to an `event` struct of counter contributions that sorts by `order_cols`."""
    time_col, sequence_col = order_cols
    contributions = (
        when(conditions.get(name, lit(False)), 1).otherwise(0).cast("long").alias(name)
        for name in COUNTERS
    )
    event = struct(
        col(time_col).alias("time"), col(sequence_col).alias("number"), *contributions
    )
    return df.select(
        col(key_col).alias("complaint_id"),
        lit(feed).alias("feed"),
        event.alias("event"),
    )


@job
def stream_status_counters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    replay: bool = False,
) -> DataFrame:
    """Incrementally update the dashboard's eight counters from the change and step streams."""
    return CountersStream(spark, output_dir).run(source_dir, every, replay)
