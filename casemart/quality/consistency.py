"""Consistency checks within the source tables and against their change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from casemart.catalog import job
from casemart.defaults import SNAPSHOT_TIME
from casemart.functions.times import seconds_between, timestamp_literal
from casemart.history.versions import get_latest_versions
from casemart.operators.groups import union_all
from casemart.operators.joins import lookup_join
from casemart.plans.status_log import last_step, aggregate_by_complaint
from casemart.sources.tables import keyed, read_table, read_tables

AUDITED_TABLES = ("complaints", "complaint_processes", "users", "admins", "news")


@job
def status_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """List complaints whose status differs from the status of their latest step.

    The fact tables count user outcomes by complaint status and service outcomes by step status.
    """
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    joined = keyed(complaints, "complaint_id", "status", "updated_at").join(
        aggregate_by_complaint(steps, last_step("status")), "complaint_id"
    )
    return joined.filter(
        ~lower("status").eqNullSafe(lower("last_step.status"))
    ).selectExpr(
        "complaint_id",
        "status AS complaint_status",
        "last_step.status AS log_status",
        "last_step.id AS step_id",
        "last_step.created_at AS step_at",
        "last_step.created_at > updated_at AS log_is_newer",
    )


@job
def feed_reconciliation(
    spark: SparkSession, source_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List mismatches between the complaints table and the change feed as of `snapshot_time`."""
    complaints, changes = read_tables(
        spark, source_dir, "complaints", "complaint_changes"
    )
    values = struct(
        *(name for name in complaints.columns if name not in ("id", "updated_at"))
    )
    source = complaints.select(
        "id",
        col("updated_at").alias("source_updated_at"),
        values.alias("source_values"),
    )
    feed = get_latest_versions(
        changes.filter(col("updated_at") < timestamp_literal(snapshot_time)),
        values.alias("feed_values"),
    ).withColumnRenamed("updated_at", "feed_updated_at")

    source_time = col("source_updated_at")
    feed_time = col("feed_updated_at")
    finding = (
        when(feed_time.isNull(), "missing_in_feed")
        .when(source_time.isNull(), "missing_in_source")
        .when(feed_time < source_time, "feed_behind")
        .when(feed_time > source_time, "feed_ahead")
        .when(col("source_values") != col("feed_values"), "values_differ")
    )
    joined = source.join(feed, "id", "full")
    findings = joined.select("id", finding.alias("finding"), source_time, feed_time)
    return findings.filter(isnotnull("finding"))


@job
def timestamp_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """List rows with out-of-order timestamps, which distort time slices and durations."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    filing_times = keyed(
        complaints, "complaint_id", col("created_at").alias("filed_at")
    )
    step_anomalies = _find_anomalies(
        lookup_join(steps, filing_times, "complaint_id", spread_by="id"),
        "complaint_processes",
        _timestamp_order_check("step_before_complaint", "created_at", "filed_at"),
    )
    audit_checks = (
        _timestamp_order_check("updated_before_created", "updated_at", "created_at"),
        _timestamp_order_check("deleted_before_created", "deleted_at", "created_at"),
    )
    table_anomalies = [
        _find_anomalies(
            read_table(spark, source_dir, table_name), table_name, *audit_checks
        )
        for table_name in AUDITED_TABLES
    ]
    return union_all([*table_anomalies, step_anomalies])


def _timestamp_order_check(anomaly: str, time_col: str, min_time_col: str) -> Column:
    gap = seconds_between(time_col, min_time_col).alias("gap_seconds")
    return when(
        col(time_col) < col(min_time_col), struct(lit(anomaly).alias("anomaly"), gap)
    )


def _find_anomalies(df: DataFrame, table_name: str, *checks: Column) -> DataFrame:
    return df.select(
        lit(table_name).alias("source_table"),
        col("id").cast("string").alias("row_id"),
        inline(array(*checks)),
    ).filter(isnotnull("anomaly"))
