"""Intermediate transformations used to build the complaint fact table."""

from pyspark.sql import DataFrame, SparkSession

from casemart.catalog import job
from casemart.functions.vocabulary import (
    CLOSED_STATUSES,
    PUBLIC,
    RESOLVED,
    has_status,
    has_type,
    is_deleted,
)
from casemart.plans import status_log
from casemart.plans.complaint_facts import (
    COUNTERS,
    build_complaint_facts,
    compute_complaint_counters,
    join_steps,
    compute_status_counters,
    compute_user_rollups,
    with_counters,
    with_reporter,
)
from casemart.plans.daily import STAGING_SORT_KEYS
from casemart.sources.tables import keyed, read_table, read_tables
from casemart.warehouse.layouts import COMPLAINT_FACTS

FACT_SOURCES = ("complaints", "complaint_processes", "users", "admins")
FACT_KEYS = ("user_id", "complaint_id", "complaint_process_id", "admin_id")
USER_COUNTS = ("user_rejected_complaints", "user_resolved_complaints")


@job
def resolved_public_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return complaints that are both public and resolved, matching case-insensitively."""
    complaints_df = read_table(spark, source_dir, "complaints")
    return complaints_df.filter(has_type(PUBLIC) & has_status(RESOLVED)).select(
        "id", "type", "status"
    )


@job
def closing_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the steps that resolve or reject a complaint."""
    steps_df = read_table(spark, source_dir, "complaint_processes")
    return steps_df.filter(has_status(*CLOSED_STATUSES)).select(
        "id", "complaint_id", "status", "created_at"
    )


@job
def deleted_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return soft-deleted complaints."""
    complaints_df = read_table(spark, source_dir, "complaints")
    return complaints_df.filter(is_deleted()).select("id", "user_id", "deleted_at")


@job
def complaint_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count all complaints, including soft-deleted ones."""
    counters_df = compute_complaint_counters(
        read_table(spark, source_dir, "complaints")
    )
    return counters_df.select("total_complaints")


@job
def deleted_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count soft-deleted complaints."""
    return compute_complaint_counters(
        read_table(spark, source_dir, "complaints")
    ).select("sum_deleted")


@job
def visibility_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count public and private complaints."""
    counters_df = compute_complaint_counters(
        read_table(spark, source_dir, "complaints")
    )
    return counters_df.select("sum_public", "sum_private")


@job
def latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest step for each complaint."""
    return status_log.get_latest_steps(
        read_table(spark, source_dir, "complaint_processes"), "status"
    )


@job
def latest_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the four status counters."""
    return compute_status_counters(read_table(spark, source_dir, "complaint_processes"))


@job
def complaints_with_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the eight global counters to every complaint."""
    complaints_df, steps_df = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    enriched_df = with_counters(
        keyed(complaints_df, "complaint_id"), complaints_df, steps_df
    )
    return enriched_df.select("complaint_id", *COUNTERS)


@job
def milestone_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest verification and closing times for complaint IDs with either in the status log."""
    return status_log.compute_milestones(
        read_table(spark, source_dir, "complaint_processes")
    )


@job
def complaints_with_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join complaints to their two milestone timestamps, which are null until reached."""
    complaints_df = keyed(read_table(spark, source_dir, "complaints"), "complaint_id")
    return complaints_df.join(
        milestone_times(spark, source_dir), "complaint_id", "left"
    )


@job
def process_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days from verification to closing per complaint, or null if either is missing."""
    process_days_col = status_log.process_days().alias("process_days")
    return complaints_with_milestones(spark, source_dir).select(
        "complaint_id", process_days_col
    )


@job
def process_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each complaint's processing time as stored in the fact table, filling nulls with 0."""
    process_time_col = status_log.process_time().alias("process_time")
    return complaints_with_milestones(spark, source_dir).select(
        "complaint_id", process_time_col
    )


@job
def user_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rejected and resolved complaints per reporter."""
    return compute_user_rollups(read_table(spark, source_dir, "complaints")).select(
        "user_id", *USER_COUNTS
    )


@job
def user_greatest_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum complaint ID per reporter."""
    rollups_df = compute_user_rollups(read_table(spark, source_dir, "complaints"))
    return rollups_df.select("user_id", "last_complaints")


@job
def users_with_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outcome counts for every user, defaulting to 0 for users with no complaints."""
    users_df = keyed(read_table(spark, source_dir, "users"), "user_id")
    return users_df.join(
        user_outcome_counts(spark, source_dir), "user_id", "left"
    ).fillna(0)


@job
def complaints_with_user_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join complaints to their reporter's aggregates, which are null if there is no reporter."""
    complaints_df = read_table(spark, source_dir, "complaints")
    return with_reporter(complaints_df, compute_user_rollups(complaints_df), "left")


@job
def joined_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return steps that have a matching complaint, reporter and admin."""
    complaints_df, steps_df, users_df, admins_df = read_tables(
        spark, source_dir, *FACT_SOURCES
    )
    user_complaints_df = with_reporter(complaints_df, keyed(users_df, "user_id"))
    joined_df = join_steps(steps_df, user_complaints_df, keyed(admins_df, "admin_id"))
    return joined_df.select(*FACT_KEYS, "status", "created_at")


@job
def fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the joined steps' keys. The fact job skips this because step IDs are unique."""
    return joined_steps(spark, source_dir).select(*FACT_KEYS).distinct()


@job
def sorted_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the complaint facts ordered by their staging sort keys."""
    facts_df = build_complaint_facts(*read_tables(spark, source_dir, *FACT_SOURCES))
    return facts_df.orderBy(*STAGING_SORT_KEYS[COMPLAINT_FACTS])
