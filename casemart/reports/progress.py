"""Complaint status reports: per complaint, per day and per submission week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from casemart.catalog import job
from casemart.defaults import SNAPSHOT_TIME
from casemart.functions.times import days_between, timestamp_literal, week_start
from casemart.functions.vocabulary import (
    IN_PROGRESS,
    OTHER,
    PENDING,
    REJECTED,
    RESOLVED,
    VERIFICATION,
    has_status,
    is_deleted,
    is_open,
    known_status,
)
from casemart.operators.joins import lookup_join
from casemart.operators.ordered import OrderedGroups, running_count
from casemart.plans.status_log import (
    STEP_ORDER,
    closed_at,
    first_response_at,
    last_step,
    aggregate_by_complaint,
    process_days,
    verified_at,
)
from casemart.reports.volume import build_date_spine
from casemart.runtime import materialize
from casemart.sources.tables import keyed, read_table, read_tables
from casemart.warehouse.stores import publish_snapshot

BACKLOG_COLUMNS = {
    PENDING: "pending",
    VERIFICATION: "verification",
    IN_PROGRESS: "on_progress",
    RESOLVED: "resolved",
    REJECTED: "rejected",
    OTHER: "other_status",
}


@job
def complaint_overview(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a fact table with one row per complaint and additive measures."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    step_summary = aggregate_by_complaint(
        steps,
        count("*").alias("steps"),
        last_step("status", "admin_id"),
        first_response_at(),
        verified_at(),
        closed_at(),
    )
    joined = keyed(complaints, "complaint_id").join(
        step_summary, "complaint_id", "left"
    )
    overview = joined.select(
        "complaint_id",
        zeroifnull("steps").alias("steps"),
        col("last_step.status").alias("latest_status"),
        col("last_step.admin_id").alias("latest_admin_id"),
        col("last_step.created_at").alias("latest_at"),
        "first_response_at",
        "verified_at",
        "closed_at",
        process_days().alias("process_days"),
    )
    return publish_snapshot(overview, "complaint_overview", output_dir)


@job
def overdue_complaints(
    spark: SparkSession,
    source_dir: str,
    moment: datetime = SNAPSHOT_TIME,
    limit_days: int = 7,
) -> DataFrame:
    """Build each admin's queue of open complaints without a recent step, longest idle first."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    non_deleted = keyed(complaints.filter(~is_deleted()), "complaint_id", "created_at")
    latest_steps = aggregate_by_complaint(steps, last_step("status", "admin_id"))
    current_state = non_deleted.join(latest_steps, "complaint_id", "left").select(
        "complaint_id",
        "last_step.admin_id",
        col("last_step.status").alias("latest_status"),
        coalesce("last_step.created_at", "created_at").alias("idle_since"),
    )
    is_idle = col("idle_since") < timestamp_literal(moment - timedelta(days=limit_days))
    overdue = materialize(
        current_state.filter(is_open("latest_status") & is_idle).withColumn(
            "idle_days", days_between("idle_since", timestamp_literal(moment))
        )
    )
    queues = OrderedGroups.of(overdue, ["admin_id"], ["idle_since", "complaint_id"])
    return queues.with_columns(queue_position=running_count()).rows


@job
def status_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the complaints in each status at the end of every day.

    Each transition emits +1 for the new state and -1 for the previous one. The backlog is the
    running sum of these deltas, which avoids expanding complaints over days with no activity.
    """
    steps = read_table(spark, source_dir, "complaint_processes").filter(
        isnotnull("complaint_id")
    )
    daily_states = steps.groupBy(
        "complaint_id", to_date("created_at").alias("report_date")
    ).agg(max_by(known_status(), struct(*STEP_ORDER)).alias("state"))
    # The window sees at most one row per complaint per calendar day, regardless of step count.
    prev_state = lag("state").over(
        Window.partitionBy("complaint_id").orderBy("report_date")
    )
    deltas = daily_states.withColumn("before", prev_state).selectExpr(
        "report_date", "stack(2, state, 1, before, -1) AS (state, change)"
    )
    zero_deltas = build_date_spine(steps).select(
        "report_date", explode(lit(list(BACKLOG_COLUMNS))), lit(0)
    )
    daily_deltas = deltas.union(zero_deltas).groupBy("report_date", "state")
    running_window = Window.partitionBy("state").orderBy("report_date")
    backlog = daily_deltas.agg(
        F.sum(F.sum("change")).over(running_window).alias("backlog")
    )
    return backlog.groupBy("report_date").agg(
        *(
            F.max(when(col("state") == state, col("backlog"))).alias(name)
            for state, name in BACKLOG_COLUMNS.items()
        )
    )


@job
def settlement_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each week's complaints that were verified, worked on and resolved, in that order.

    A complaint completes the funnel if and only if an in-progress step falls between its first
    verification and its last resolution, so its steps do not need sorting.
    """
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    sort_key = struct(*STEP_ORDER)

    def sort_key_if(status: str) -> Column:
        return when(has_status(status), sort_key)

    bounds = aggregate_by_complaint(
        steps.filter(has_status(VERIFICATION, RESOLVED)),
        F.min(sort_key_if(VERIFICATION)).alias("first_verification"),
        F.max(sort_key_if(RESOLVED)).alias("last_resolution"),
    )
    in_progress = lookup_join(
        steps.filter(has_status(IN_PROGRESS)), bounds, "complaint_id", spread_by="id"
    )
    progress_flags = in_progress.filter(sort_key > col("first_verification")).select(
        "complaint_id",
        lit(True).alias("worked_on"),
        (sort_key < col("last_resolution")).alias("resolved"),
    )
    review_flags = steps.filter(has_status(VERIFICATION, REJECTED)).select(
        "complaint_id",
        has_status(VERIFICATION).alias("verified"),
        has_status(REJECTED).alias("rejected"),
    )
    stages = ("verified", "worked_on", "resolved", "rejected")
    stage_flags = aggregate_by_complaint(
        progress_flags.unionByName(review_flags, allowMissingColumns=True),
        *(bool_or(stage).alias(stage) for stage in stages),
    )
    weekly_counts = (
        keyed(complaints, "complaint_id", week_start("created_at").alias("week_start"))
        .join(stage_flags, "complaint_id", "left")
        .groupBy("week_start")
        .agg(
            count("*").alias("submitted"),
            *(count_if(stage).alias(stage) for stage in stages),
        )
    )
    return weekly_counts.withColumn(
        "resolved_share", col("resolved") / col("submitted")
    )
