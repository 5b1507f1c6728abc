"""An append-only table deduplicated by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, to_date
from pyspark.sql.types import StructField, StructType

from casemart.sources.schemas import INTEGER
from casemart.warehouse.stores import (
    overwrite_partitions,
    partition_values,
    read_partitions,
)


@dataclass(frozen=True)
class DeduplicatedLog:
    """An append-only log partitioned by the date of the `time` column and by batch ID.

    A redelivered row is an exact copy, so it falls in the same date partition as the original.
    Checking the stored keys for a batch's dates therefore finds every duplicate, however late it
    arrives. Streaming deduplication would have to keep all keys in state indefinitely.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    time: str

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch by key and exclude keys written by earlier batches."""
        days = batch.agg(collect_set(to_date(self.time).cast("string"))).first()[0]
        existing_df = self._read(set(days) & set(self._days())).filter(
            col("batch") < batch_id
        )
        return batch.dropDuplicates([self.key]).join(existing_df, self.key, "left_anti")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting any partial output from an interrupted attempt."""
        output_df = df.select(
            *self.schema.names,
            to_date(self.time).alias("day"),
            lit(batch_id).alias("batch")
        )
        overwrite_partitions(
            output_df.hint("rebalance", "day"), self.path, "day", "batch"
        )

    def read(self) -> DataFrame:
        return self._read(self._days()).drop("batch")

    def _days(self) -> list[str]:
        return partition_values(self.spark, self.path, "day")

    def _read(self, days) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", INTEGER)])
        return read_partitions(self.spark, self.path, schema, "day", days)
