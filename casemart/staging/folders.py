"""Load a directory of externally produced CSV files, validating each file independently."""

from pyspark.sql import DataFrame, SparkSession

from casemart.runtime import run_concurrently
from casemart.staging.csv_files import StagedFile, StagingArea
from casemart.warehouse.layouts import TableLayout
from casemart.warehouse.star import Warehouse

REPORT_SCHEMA = (
    "file_path string, destination string, file_date date, outcome string, reason string,"
    " records long"
)


def load_csv_folder(
    spark: SparkSession, staging_dir: str, warehouse_dir: str
) -> DataFrame:
    """Recursively load the CSV files in a directory and report each file's outcome.

    The file name determines the target table and date, and the header determines the column order.
    A `loaded` file overwrites that date's partition, or the whole fact table. A file with a
    `bad_header` or `bad_record` is skipped without affecting other files. If several valid files
    target the same partition or fact table, the last by date and path is loaded and the rest are
    `superseded`. Files with unrecognized names are `ignored`.
    """
    staging = StagingArea(spark, staging_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    paths = staging.all_paths()
    staged_files = staging.routed(paths)

    def load_table(layout: TableLayout) -> list[tuple]:
        inspected_files = staging.inspect(
            [file for file in staged_files if file.layout == layout and file.day]
        )
        valid_files = sorted(
            (file for file in inspected_files if not file.fault),
            key=lambda f: (f.day, f.path),
        )
        latest_files = list(
            {layout.is_fact or file.day: file for file in valid_files}.values()
        )
        if latest_files and layout.is_fact:
            warehouse.load(
                layout, latest_files[0].day, staging.read(layout, *latest_files)
            )
        elif latest_files:
            warehouse.load_days(
                layout,
                [f.day for f in latest_files],
                staging.read(layout, *latest_files),
            )
        return [
            _to_report_row(file, "loaded" if file in latest_files else "superseded")
            for file in inspected_files
        ]

    load_results = run_concurrently(
        spark, load_table, {file.layout for file in staged_files if file.day}
    )
    outcomes = {row[0]: row for rows in load_results.values() for row in rows}
    ignored_values = (None, None, "ignored", None, None)
    return spark.createDataFrame(
        [outcomes.get(path, (path, *ignored_values)) for path in paths], REPORT_SCHEMA
    )


def _to_report_row(file: StagedFile, outcome_if_valid: str) -> tuple:
    outcome, reason = file.fault or (outcome_if_valid, None)
    return file.path, file.layout.destination, file.day, outcome, reason, file.records
