"""Complaint reports by area, defined as the postcode at the end of the complaint's address."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from casemart.catalog import job
from casemart.functions.times import hours_between
from casemart.functions.vocabulary import (
    PUBLIC,
    REJECTED,
    RESOLVED,
    RESPONSE_STATUSES,
    UNKNOWN,
    has_status,
    has_type,
    is_deleted,
    is_open,
    postcode,
)
from casemart.operators.groups import top_per_key
from casemart.plans.status_log import first_response_at, aggregate_by_complaint
from casemart.sources.tables import keyed, read_table, read_tables


@job
def area_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare areas by complaint volume, outcomes and time to first response."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    responses = aggregate_by_complaint(
        steps.filter(has_status(*RESPONSE_STATUSES)), first_response_at()
    )
    with_postcode = keyed(
        complaints,
        "complaint_id",
        postcode().alias("postcode"),
        "user_id",
        "status",
        "created_at",
    )
    response_hours = hours_between("created_at", "first_response_at")
    resolved_count = count_if(has_status(RESOLVED))
    return (
        with_postcode.join(responses, "complaint_id", "left")
        .groupBy("postcode")
        .agg(
            count("*").alias("complaints"),
            count_distinct("user_id").alias("reporters"),
            resolved_count.alias("resolved"),
            count_if(has_status(REJECTED)).alias("rejected"),
            (resolved_count / count("*")).alias("resolved_share"),
            count("first_response_at").alias("responded"),
            avg(when(response_hours < 0, 0).otherwise(response_hours)).alias(
                "mean_response_hours"
            ),
        )
    )


@job
def area_spikes(
    spark: SparkSession,
    source_dir: str,
    baseline_days: int = 14,
    factor: float = 3.0,
    min_complaints: int = 5,
) -> DataFrame:
    """Detect days when an area's complaint count exceeds `factor` times its trailing daily mean."""
    complaints = read_table(spark, source_dir, "complaints")
    created_date = to_date("created_at")
    daily_counts = (
        complaints.groupBy(
            postcode().alias("postcode"), created_date.alias("report_date")
        )
        .agg(
            count("*").alias("submitted"), count_distinct("user_id").alias("reporters")
        )
        .filter(col("postcode") != UNKNOWN)
    )
    date_window = Window.partitionBy("postcode").orderBy(unix_date("report_date"))
    trailing_total = zeroifnull(
        F.sum("submitted").over(date_window.rangeBetween(-baseline_days, -1))
    )
    first_eligible_date = complaints.agg(
        date_add(F.min(created_date), baseline_days)
    ).scalar()
    spikes = daily_counts.withColumn("recent", trailing_total).filter(
        (col("submitted") >= min_complaints)
        & (col("submitted") * baseline_days > col("recent") * factor)
        & (col("report_date") >= first_eligible_date)
    )
    baseline = (col("recent") / baseline_days).alias("baseline")
    return spikes.select("postcode", "report_date", "submitted", baseline, "reporters")


@job
def top_liked_open_complaints(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Rank each area's most liked public complaints that are still open."""
    complaints = read_table(spark, source_dir, "complaints")
    candidates = keyed(
        complaints.filter(~is_deleted() & has_type(PUBLIC) & is_open()),
        "complaint_id",
        postcode().alias("postcode"),
        zeroifnull("total_likes").alias("likes"),
        "created_at",
    )
    sort_order = [desc("likes"), asc("created_at"), asc("complaint_id")]
    top_complaints = top_per_key(candidates, ["postcode"], sort_order, places)
    return top_complaints.select(
        "postcode", "place", "complaint_id", "likes", "created_at"
    )
