"""Intermediate staging and load results. Each view that writes data uses its own new directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, substring_index

from casemart.catalog import job
from casemart.defaults import CORPUS_START_DATE, RUN_DATE
from casemart.functions.phones import phone_error_reason
from casemart.plans.backfill import backfill
from casemart.plans.daily import DailyJob
from casemart.plans.dimensions import build_dimension
from casemart.sources.tables import read_table
from casemart.staging.csv_files import StagingArea
from casemart.staging.names import staged_file_manifest
from casemart.warehouse.layouts import DIM_COMPLAINTS, DIM_STEPS, DIM_USERS, NEWS_FACTS
from casemart.warehouse.star import Warehouse
from casemart.warehouse.validation import validate_rows, conform_to_schema


@job
def staged_news_facts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage the news facts without loading them, and return the staged file's contents."""
    daily_job = DailyJob.at(spark, source_dir)
    daily_job.stage(run_date, [NEWS_FACTS])
    return daily_job.staging.read(NEWS_FACTS, *daily_job.staging.files_of(run_date))


@job
def staged_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the user dimension for all dates and read the staged files back."""
    staging = StagingArea.at(spark, None)
    staged_files = staging.write_days(
        DIM_USERS, build_dimension(spark, source_dir, DIM_USERS)
    )
    return staging.read(DIM_USERS, *staged_files)


@job
def file_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the target dataset and table for each staged file that has a destination."""
    routed_files_df = staged_file_manifest(spark, source_dir).filter(
        isnotnull("destination")
    )
    return routed_files_df.select(
        "file_path",
        substring_index("destination", ".", 1).alias("dataset"),
        substring_index("destination", ".", -1).alias("table_name"),
    )


@job
def file_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date parsed from each staged file name, or null if it is missing or invalid."""
    return staged_file_manifest(spark, source_dir).select("file_path", "file_date")


@job
def file_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each dimension file's date in directory name format and as the reported partition ID."""
    dimension_files_df = staged_file_manifest(spark, source_dir).filter(
        isnotnull("partition_id")
    )
    return dimension_files_df.select(
        "file_path", col("file_date").cast("string").alias("day"), "partition_id"
    )


@job
def conformed_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with an accepted phone number, validated and cast to the dimension schema."""
    users_df = read_table(spark, source_dir, "users").filter(
        phone_error_reason("telephone_number").isNull()
    )
    validate_rows(users_df, DIM_USERS.schema)
    return conform_to_schema(users_df, DIM_USERS.schema)


@job
def unstaged_news_facts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite the news facts directly from the source and return the stored snapshot."""
    daily_job = DailyJob.at(spark, source_dir)
    daily_job.run_unstaged(run_date, [NEWS_FACTS])
    return daily_job.warehouse.facts(NEWS_FACTS).read()


@job
def unstaged_step_day(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite the step dimension's `run_date` partition directly from the source and return it."""
    daily_job = DailyJob.at(spark, source_dir)
    daily_job.run_unstaged(run_date, [DIM_STEPS])
    return daily_job.warehouse.dimension(DIM_STEPS).read(run_date, run_date)


@job
def unstaged_row_counts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load all seven tables directly from the source and return their row counts."""
    daily_job = DailyJob.at(spark, source_dir)
    daily_job.run_unstaged(run_date)
    return daily_job.report(run_date).select("destination", "rows_loaded")


@job
def recent_complaint_days(
    spark: SparkSession, source_dir: str, first_day: date = CORPUS_START_DATE
) -> DataFrame:
    """Backfill the complaint dimension and read its partitions from `first_day` onward."""
    warehouse = Warehouse.at(spark, None)
    backfill(warehouse, source_dir, layouts=[DIM_COMPLAINTS])
    return warehouse.dimension(DIM_COMPLAINTS).read(first_day)
