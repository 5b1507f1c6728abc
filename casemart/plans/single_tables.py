"""Single-table runs of the daily job. Each returns the table's warehouse rows for the run date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.catalog import job
from casemart.defaults import RUN_DATE
from casemart.plans.daily import DailyJob
from casemart.warehouse import layouts


@job
def complaint_facts(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the complaint facts: one row per step, with global counters and per-user outcomes."""
    daily_job = DailyJob.at(spark, source_dir, staging_dir, warehouse_dir)
    return daily_job.run_table(run_date, layouts.COMPLAINT_FACTS)


@job
def news_facts(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the news facts: one row per item, with the least and most liked categories."""
    daily_job = DailyJob.at(spark, source_dir, staging_dir, warehouse_dir)
    return daily_job.run_table(run_date, layouts.NEWS_FACTS)


@job
def dim_complaints(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the complaints updated on the run date, with prefixed ids."""
    daily_job = DailyJob.at(spark, source_dir, staging_dir, warehouse_dir)
    return daily_job.run_table(run_date, layouts.DIM_COMPLAINTS)


@job
def dim_users(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
    strict_phones: bool = False,
) -> DataFrame:
    """Load the users updated on the run date that have a valid phone number."""
    daily_job = DailyJob.at(
        spark, source_dir, staging_dir, warehouse_dir, strict_phones
    )
    return daily_job.run_table(run_date, layouts.DIM_USERS)


@job
def dim_admins(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
    strict_phones: bool = False,
) -> DataFrame:
    """Load the admins updated on the run date that have a valid phone number."""
    daily_job = DailyJob.at(
        spark, source_dir, staging_dir, warehouse_dir, strict_phones
    )
    return daily_job.run_table(run_date, layouts.DIM_ADMINS)


@job
def dim_complaint_processes(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the process steps updated on the run date, with prefixed complaint ids."""
    daily_job = DailyJob.at(spark, source_dir, staging_dir, warehouse_dir)
    return daily_job.run_table(run_date, layouts.DIM_STEPS)


@job
def dim_news(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the news items updated on the run date, with their category names."""
    daily_job = DailyJob.at(spark, source_dir, staging_dir, warehouse_dir)
    return daily_job.run_table(run_date, layouts.DIM_NEWS)
