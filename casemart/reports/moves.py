"""Status transition reports. A transition is a pair of consecutive steps of one complaint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lit,
    lower,
    max_by,
    percentile_approx,
    replace,
    sort_array,
    struct,
    substr,
    when,
)

from casemart.catalog import job
from casemart.functions.times import hours_between, month_start
from casemart.functions.vocabulary import (
    CLOSED_STATUSES,
    OPEN_STATUSES,
    STATUSES,
    has_status,
    status_label,
)
from casemart.operators.joins import attach_totals
from casemart.operators.ordered import next_row, previous_row, running_count
from casemart.plans.status_log import STEP_ORDER, group_ordered_steps
from casemart.sources.tables import read_table

WAIT_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

STATUS_CHANGES_PER_CHUNK = 10_000


def filter_recognized_steps(steps: DataFrame) -> DataFrame:
    """Keep steps with one of the five known statuses and lowercase the status."""
    return steps.filter(has_status(*STATUSES)).withColumn("status", lower("status"))


def get_status_transitions(steps: DataFrame) -> DataFrame:
    """Return one row per transition, with its duration in hours and an admin handoff flag."""
    next_step = next_row("status", "admin_id", "created_at")
    step_pairs = group_ordered_steps(steps).with_columns(next=next_step).rows
    return step_pairs.filter(isnotnull("next")).select(
        "complaint_id",
        "created_at",
        status_label().alias("from_status"),
        status_label("next.status").alias("to_status"),
        (col("admin_id") != col("next.admin_id")).alias("is_handoff"),
        hours_between("created_at", "next.created_at").alias("hours"),
    )


@job
def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the transitions between each pair of statuses, with their durations and handoffs."""
    transitions = get_status_transitions(
        read_table(spark, source_dir, "complaint_processes")
    )
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("moves"),
        count_distinct("complaint_id").alias("complaints"),
        count_if("is_handoff").alias("handoffs"),
        avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )


@job
def approx_wait_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail wait times per status and month using quantile sketches."""
    transitions = get_status_transitions(
        read_table(spark, source_dir, "complaint_processes")
    )
    quantiles = percentile_approx(
        "hours", list(WAIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return transitions.groupBy(
        month_start("created_at").alias("step_month"),
        col("from_status").alias("status"),
    ).agg(
        count("*").alias("waits"),
        *(quantiles[index].alias(name) for index, name in enumerate(WAIT_QUANTILES)),
    )


@job
def reopened_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the complaints that were reopened, with the admin who had closed them."""
    steps = filter_recognized_steps(
        read_table(spark, source_dir, "complaint_processes")
    )
    step_pairs = (
        group_ordered_steps(steps)
        .with_columns(previous=previous_row("status", "admin_id"))
        .rows
    )
    is_reopening = col("status").isin(*OPEN_STATUSES) & col("previous.status").isin(
        *CLOSED_STATUSES
    )
    complaints = step_pairs.groupBy("complaint_id").agg(
        count_if(is_reopening).alias("reopenings"),
        F.min(when(is_reopening, struct(*STEP_ORDER, "previous"))).alias("first"),
        max_by(col("status").isin(*CLOSED_STATUSES), struct(*STEP_ORDER)).alias(
            "closed_now"
        ),
    )
    return complaints.filter("reopenings > 0").selectExpr(
        "complaint_id",
        "reopenings",
        "first.created_at AS first_reopened_at",
        "first.previous.status AS closed_as",
        "first.previous.admin_id AS closed_by",
        "closed_now",
    )


@job
def status_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct status paths, with their share of complaints and mean duration."""
    steps = filter_recognized_steps(
        read_table(spark, source_dir, "complaint_processes")
    )
    # Encode each path as one digit per status change. Long paths are assembled from chunks.
    status_code = array_position(lit(list(STATUSES)), col("status")).cast("string")
    is_change = ~col("status").eqNullSafe(col("previous.status"))
    numbered_steps = (
        group_ordered_steps(steps)
        .with_columns(previous=previous_row("status"))
        .with_columns(change_no=running_count(is_change))
        .rows
    )
    chunk_id = floor(col("change_no") / STATUS_CHANGES_PER_CHUNK).alias("stretch")
    chunks = numbered_steps.groupBy("complaint_id", chunk_id).agg(
        _concat_routes(
            when(is_change, struct("change_no", status_code.alias("route")))
        ),
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
    )
    complaint_paths = chunks.groupBy("complaint_id").agg(
        _concat_routes(struct("stretch", "route")),
        hours_between(F.min("started_at"), F.max("ended_at")).alias("hours"),
    )
    path_stats = complaint_paths.groupBy("route").agg(
        count("*").alias("complaints"), avg("hours").alias("mean_hours")
    )

    path = col("route")
    for code, status in enumerate(STATUSES, start=1):
        path = replace(path, lit(str(code)), lit(f">{status}"))
    return attach_totals(
        path_stats, steps.agg(count_distinct("complaint_id").alias("total"))
    ).select(
        substr(path, lit(2)).alias("status_path"),
        "complaints",
        (col("complaints") / col("total")).alias("share"),
        "mean_hours",
    )


def _concat_routes(segment: Column) -> Column:
    """Return an aggregate that sorts the non-null structs and concatenates their `route` fields."""
    return array_join(sort_array(collect_list(segment))["route"], "").alias("route")
