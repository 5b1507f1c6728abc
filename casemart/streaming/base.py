"""Shared streaming job logic: resuming from checkpoints and replaying stored tables."""

import hashlib
from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.times import timestamp_literal
from casemart.runtime import new_output_path, create_scratch_dir
from casemart.session import settings, get_missing_recommended_settings
from casemart.sources import files
from casemart.sources.tables import read_table, stream_table, table_path
from casemart.warehouse.stores import UPDATED_DATE
from casemart.warehouse.validation import LoadRefused

# The column that defines the arrival order of each table's rows.
ARRIVAL_ORDER_COLUMNS = {
    "complaints": "created_at",
    "complaint_processes": "id",
    "complaint_changes": "captured_at",
    "reply_requests": "requested_at",
    "staged_records": "record_id",
}

ROWS_PER_STATE_PARTITION = 250_000
IDLE_SECONDS = 60


class StreamJob(ABC):
    """Base class for jobs that maintain tables in `output_dir` from the streams in `inputs`.

    Spark retries an interrupted micro-batch on restart, so `store` must be idempotent. The
    checkpoint is stored alongside the output tables because neither is valid without the other.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    counts_every_row = False
    """Whether a redelivered row would be double-counted."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.is_rehearsal = output_dir is None
        self.output_dir = output_dir or new_output_path(spark, "stream")

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per input."""
        return streams[0]

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def pass_time(self) -> None:
        """Apply time-based updates. `run` calls this even while the stream is idle."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the interval `every`, e.g. '1 minute'.

        Uses the RocksDB state store unless the session configures another provider.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/_progress")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with settings(self.spark, get_missing_recommended_settings(self.spark)):
            return writer.start()

    def follow(self, input_dir: str, every: str | None = None) -> StreamingQuery:
        """Start streaming Parquet files from `input_dir`, laid out like a source directory."""
        for path in (
            table_path(input_dir, name) for name in self.inputs if self.counts_every_row
        ):
            entries = files.list_names(self.spark, path)
            if any(
                entry.startswith(("snapshot=", f"{UPDATED_DATE}=")) for entry in entries
            ):
                raise LoadRefused(
                    f"{path} is an extract: landed again, its rows would count twice"
                )
        streams = [stream_table(self.spark, input_dir, name) for name in self.inputs]
        return self.start(*streams, every=every)

    def run(
        self, source_dir: str, every: str | None = None, replay: bool = False
    ) -> DataFrame:
        """Stream or `replay` the source tables and return the result.

        A job without an output directory has no checkpoint to resume from, so it always replays.
        """
        if replay or self.is_rehearsal:
            return self.replay(source_dir)
        self._bind_to(source_dir)
        query = self.follow(source_dir, every)
        while not query.awaitTermination(IDLE_SECONDS):
            self.pass_time()
        self.pass_time()
        return self.result()

    def _bind_to(self, source_dir: str) -> None:
        """Pin the output directory to a single source path.

        Checkpoints track files by path, so a copy of the source would be fully reprocessed.
        """
        path_hash = hashlib.sha256(
            files.get_absolute_path(self.spark, source_dir).encode()
        ).hexdigest()
        if files.list_names(self.spark, f"{self.output_dir}/_source") not in (
            [],
            [path_hash],
        ):
            raise LoadRefused(
                f"{self.output_dir} was filled from another source or by a replay"
            )
        files.make_dir(self.spark, f"{self.output_dir}/_source/{path_hash}")

    def replay(self, source_dir: str, num_splits: int = 3) -> DataFrame:
        """Replay stored tables through a new job in arrival order and return its result.

        The query stops after each split and restarts from its checkpoint.
        """
        input_dir = create_scratch_dir(self.spark)
        self._bind_to(input_dir)
        tables = {
            name: read_table(self.spark, source_dir, name) for name in self.inputs
        }
        splits = {
            name: _split(df, ARRIVAL_ORDER_COLUMNS[name], num_splits)
            for name, df in tables.items()
        }
        num_partitions = _get_num_state_partitions(
            self.spark, sum(df.count() for df in tables.values())
        )
        for split_index in range(num_splits):
            for name in self.inputs:
                splits[name][split_index].write.mode("append").parquet(
                    table_path(input_dir, name)
                )
            with settings(self.spark, {"spark.sql.shuffle.partitions": num_partitions}):
                query = self.follow(input_dir)
            query.awaitTermination()
        return self.result()


def _get_num_state_partitions(spark: SparkSession, row_count: int) -> int:
    """Size the partition count to the data, since even empty partitions commit state each batch."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_STATE_PARTITION
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _split(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into `num_splits` consecutive ranges of `column` with similar row counts."""
    fractions = [i / num_splits for i in range(num_splits)]
    quantiles = df.agg(percentile_approx(column, fractions, 100)).first()[0]
    if quantiles is None:
        return [df, *[df.limit(0)] * (num_splits - 1)]

    def is_at_least(value) -> Column:
        lower_bound = lit(value) if isinstance(value, int) else timestamp_literal(value)
        return isnotnull(column) & (col(column) >= lower_bound)

    bounds = [lit(True), *map(is_at_least, quantiles[1:]), lit(False)]
    return [df.filter(start & ~end) for start, end in pairwise(bounds)]
