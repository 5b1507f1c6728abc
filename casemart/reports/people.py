"""Reports per admin and per user."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    rank,
    struct,
)

from casemart.catalog import job
from casemart.functions.times import week_start
from casemart.functions.vocabulary import REJECTED, RESOLVED, has_status, is_deleted
from casemart.linking.accounts import linked_accounts
from casemart.plans.complaint_facts import max_complaint_id
from casemart.sources.tables import keyed, read_tables

SCORECARD_COUNTS = ("complaints", "resolved", "rejected", "deleted", "likes")


@job
def admin_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each admin's weekly step and outcome counts, with their workload share and rank."""
    steps, admins = read_tables(spark, source_dir, "complaint_processes", "admins")
    # Use a weekday bitmask; a second distinct count would double the rows before the shuffle.
    active_days = expr("bit_count(bit_or(shiftleft(1, weekday(created_at))))").cast(
        "long"
    )
    weekly = steps.groupBy(
        "admin_id", week_start("created_at").alias("week_start")
    ).agg(
        count("*").alias("steps"),
        count_distinct("complaint_id").alias("complaints"),
        active_days.alias("active_days"),
        count_if(has_status(RESOLVED)).alias("resolved_steps"),
        count_if(has_status(REJECTED)).alias("rejected_steps"),
    )
    joined = weekly.join(
        keyed(admins, "admin_id", col("name").alias("admin_name")), "admin_id"
    )
    week_window = Window.partitionBy("week_start")
    return joined.select(
        "admin_id",
        "week_start",
        "admin_name",
        *weekly.columns[2:],
        (col("steps") / F.sum("steps").over(week_window)).alias("share"),
        rank()
        .over(week_window.orderBy(desc("steps")))
        .cast("long")
        .alias("workload_rank"),
    )


@job
def user_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each user's complaints, with the latest ID and the maximum ID used in the facts."""
    users, complaints = read_tables(spark, source_dir, "users", "complaints")
    per_user = complaints.groupBy("user_id").agg(
        count("*").alias("complaints"),
        count_if(has_status(RESOLVED)).alias("resolved"),
        count_if(has_status(REJECTED)).alias("rejected"),
        count_if(is_deleted()).alias("deleted"),
        F.sum("total_likes").alias("likes"),
        max_complaint_id().alias("greatest_complaint_id"),
        F.max(struct("created_at", "id"))["id"].alias("newest_complaint_id"),
    )
    return (
        keyed(users, "user_id")
        .join(per_user, "user_id", "left")
        .fillna(0, SCORECARD_COUNTS)
    )


@job
def person_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate user scorecards across linked accounts, for people with multiple accounts."""
    joined = linked_accounts(spark, source_dir).join(
        user_scorecard(spark, source_dir), "user_id"
    )
    return joined.groupBy("group_id").agg(
        count("*").alias("accounts"),
        count_if(col("complaints") > 0).alias("complaining_accounts"),
        *(F.sum(name).alias(name) for name in SCORECARD_COUNTS),
    )
