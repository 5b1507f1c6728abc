"""Ingest staged CSV records as they arrive, without waiting for complete files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from casemart.catalog import job
from casemart.runtime import cached, run_concurrently
from casemart.sources.schemas import INTEGER, TEXT, build_schema
from casemart.staging.loads import QUARANTINE_COLUMNS
from casemart.staging.records import (
    validate_records,
    is_routed,
    cast_records,
    with_fields,
)
from casemart.streaming.base import StreamJob
from casemart.warehouse.layouts import LAYOUTS
from casemart.warehouse.stores import replace_partition

OUTCOMES = ("appended", "quarantined", "ignored")
OUTCOME_COUNTS_SCHEMA = build_schema(
    file_path=TEXT, destination=TEXT, outcome=TEXT, count=INTEGER
)


class IngestionStream(StreamJob):
    """Appends valid records to seven typed landing tables and quarantines invalid records."""

    inputs = ("staged_records",)
    counts_every_row = True

    def transform(self, records: DataFrame) -> DataFrame:
        outcome = (
            when(~is_routed(), "ignored")
            .when(isnotnull("reason"), "quarantined")
            .otherwise("appended")
        )
        return validate_records(records.filter(~col("is_header"))).withColumn(
            "outcome", outcome
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def write_output(name: str) -> None:
            replace_partition(
                outputs[name], f"{self.output_dir}/{name}", "batch", batch_id
            )

        with cached(batch):
            valid_df = batch.filter("outcome = 'appended'")
            outputs = {
                f"landing/{layout.table}": cast_records(
                    with_fields(
                        valid_df.filter(col("destination") == layout.destination)
                    ),
                    layout,
                    "record_id",
                    "file_path",
                    "file_date",
                )
                for layout in LAYOUTS
            }
            invalid_df = batch.filter("outcome = 'quarantined'")
            outputs["quarantine"] = invalid_df.select(*QUARANTINE_COLUMNS)
            outputs["tallies"] = batch.groupBy(
                "file_path", "destination", "outcome"
            ).count()
            run_concurrently(self.spark, write_output, outputs)

    def result(self) -> DataFrame:
        """Return each file's record counts by outcome."""
        outcome_counts = self.spark.read.schema(OUTCOME_COUNTS_SCHEMA).parquet(
            f"{self.output_dir}/tallies"
        )
        return outcome_counts.groupBy("file_path", "destination").agg(
            *(
                expr(f"sum(if(outcome = '{name}', count, 0)) AS {name}")
                for name in OUTCOMES
            )
        )


@job
def stream_staged_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    replay: bool = False,
) -> DataFrame:
    """Stream staged records into typed tables or quarantine, and count outcomes per file."""
    return IngestionStream(spark, output_dir).run(source_dir, every, replay)
