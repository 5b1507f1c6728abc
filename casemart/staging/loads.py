"""Load jobs for a staging directory, read from `staged_records` (one row per raw CSV record)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from casemart.catalog import job
from casemart.operators.groups import latest_per_key
from casemart.runtime import materialize, run_concurrently
from casemart.sources.tables import read_table
from casemart.staging.names import parse_destination, route
from casemart.staging.records import validate_records, cast_records, with_fields
from casemart.warehouse.layouts import (
    COMPLAINT_FACTS,
    DIM_COMPLAINTS,
    FACTS,
    LAYOUTS,
    TableLayout,
)
from casemart.warehouse.star import Warehouse
from casemart.warehouse.stores import publish_snapshot

QUARANTINE_COLUMNS = ("record_id", "file_path", "reason", "column_name", "raw_text")


def load_records(
    records: DataFrame, warehouse: Warehouse, layouts: Sequence[TableLayout] = LAYOUTS
) -> DataFrame:
    """Load each staged file on an all-or-nothing basis and report its outcome.

    Files are applied in path order, each overwriting a fact table or one daily dimension partition.
    Since the last valid file per target wins, only those files are written, in one job per table.
    """
    file_outcomes = materialize(_get_file_outcomes(records, layouts))
    is_fact = col("destination").isin([layout.destination for layout in FACTS])
    loaded_files = file_outcomes.filter(col("outcome") == "loaded").select(
        "destination", when(~is_fact, col("file_date")).alias("day"), "file_path"
    )
    # Safe to collect: at most one file per table and calendar day.
    latest_files = latest_per_key(
        loaded_files, ["destination", "day"], ["file_path"]
    ).collect()

    def write_table(layout: TableLayout) -> None:
        table_files = [
            file for file in latest_files if file.destination == layout.destination
        ]
        table_records = records.filter(
            col("file_path").isin([file.file_path for file in table_files])
            & ~col("is_header")
        )
        typed_df = cast_records(with_fields(route(table_records)), layout, "file_date")
        if not layout.is_fact:
            warehouse.dimension(layout).replace_days(
                typed_df, covering=[file.day for file in table_files]
            )
        elif table_files or not warehouse.facts(layout).exists():
            updated_at = col("file_date").cast("timestamp_ntz")
            warehouse.facts(layout).replace(
                typed_df.withColumn("updated_at", updated_at)
            )

    run_concurrently(records.sparkSession, write_table, layouts)
    is_latest = col("file_path").isin([file.file_path for file in latest_files])
    rows_remaining = when(is_latest, col("rows_loaded")).otherwise(0)
    return file_outcomes.drop("file_date").withColumn("rows_remaining", rows_remaining)


def _get_file_outcomes(records: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    file_stats = (
        validate_records(records, layouts)
        .groupBy("file_path", "destination", "file_date")
        .agg(
            count_if(~col("is_header")).alias("records"),
            count("reason").alias("faults"),
        )
    )
    is_target = col("destination").isin([layout.destination for layout in layouts])
    is_valid = is_target & isnotnull("file_date") & (col("faults") == 0)
    return file_stats.select(
        "file_path",
        "destination",
        "file_date",
        when(is_valid, "loaded")
        .when(is_target, "failed")
        .otherwise("ignored")
        .alias("outcome"),
        when(is_valid, col("records")).otherwise(0).alias("rows_loaded"),
    )


@job
def staged_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid staged record with its raw text and first validation error."""
    validated_df = validate_records(read_table(spark, source_dir, "staged_records"))
    invalid_df = validated_df.filter(isnotnull("reason")).select(*QUARANTINE_COLUMNS)
    return publish_snapshot(invalid_df, "staged_rejects", output_dir).drop("raw_text")


@job
def staged_folder_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a staging directory into the seven warehouse tables, skipping invalid files."""
    records = read_table(spark, source_dir, "staged_records")
    return load_records(records, Warehouse.at(spark, warehouse_dir))


@job
def staged_complaints_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the complaint dimension from staged files, using the last valid file per day."""
    warehouse = _load_table(spark, source_dir, warehouse_dir, DIM_COMPLAINTS)
    return warehouse.dimension(DIM_COMPLAINTS).read(date.min)


@job
def staged_fact_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the last valid staged snapshot of complaint facts, timestamped with its file date."""
    warehouse = _load_table(spark, source_dir, warehouse_dir, COMPLAINT_FACTS)
    return warehouse.facts(COMPLAINT_FACTS).read()


def _load_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, layout: TableLayout
) -> Warehouse:
    warehouse = Warehouse.at(spark, warehouse_dir)
    records = read_table(spark, source_dir, "staged_records")
    table_records = records.filter(parse_destination("file_path") == layout.destination)
    load_records(table_records, warehouse, [layout])
    return warehouse
