"""Reports on how long complaints take to close.

Durations are whole days, so both reports first aggregate the complaints into a small histogram and
compute exact statistics from it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    product,
    when,
)

from casemart.catalog import job
from casemart.defaults import SNAPSHOT_TIME
from casemart.functions.times import days_between, month_start, timestamp_literal
from casemart.functions.vocabulary import CLOSED_STATUSES, has_status, visibility
from casemart.plans.status_log import (
    compute_milestones,
    aggregate_by_complaint,
    process_days,
)
from casemart.sources.tables import keyed, read_tables


@job
def process_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the exact distribution of processing time per closing month and visibility."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    durations = compute_milestones(steps).select(
        "complaint_id",
        month_start("closed_at").alias("closed_month"),
        process_days().alias("days"),
    )
    group_keys = ("closed_month", "visibility")
    histogram = (
        durations.filter(isnotnull("days"))
        .join(
            keyed(complaints, "complaint_id", visibility().alias("visibility")),
            "complaint_id",
        )
        .groupBy(*group_keys, "days")
        .count()
    )
    window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("days")),
            "total": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to") >= percent * col("total"), col("days")))

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("complaints"),
        expr("sum(if(days < 0, count, 0))").alias("negative_times"),
        expr("sum(days * count) / sum(count)").alias("mean_days"),
        percentile(50).alias("p50_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


@job
def time_to_close_curve(
    spark: SparkSession, source_dir: str, snapshot_date: date = SNAPSHOT_TIME.date()
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of complaints still open at each age.

    A complaint that was never closed is censored at deletion, or at `snapshot_date` if not deleted.
    """
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    closing_steps = steps.filter(has_status(*CLOSED_STATUSES))
    first_closures = aggregate_by_complaint(
        closing_steps, F.min("created_at").alias("closed_at")
    )
    ended_at = coalesce("closed_at", "deleted_at", timestamp_literal(snapshot_date))
    age_days = greatest(days_between("created_at", ended_at), lit(0))
    histogram = (
        keyed(complaints, "complaint_id", "type", "created_at", "deleted_at")
        .join(first_closures, "complaint_id", "left")
        .groupBy(visibility().alias("visibility"), age_days.alias("age_days"))
        .agg(count("*").alias("ended"), count("closed_at").alias("closed"))
    )
    age_window = Window.partitionBy("visibility").orderBy("age_days")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return histogram.withColumn("at_risk", F.sum("ended").over(at_risk_window)).select(
        "visibility",
        "age_days",
        "at_risk",
        "closed",
        (col("ended") - col("closed")).alias("censored"),
        product(1 - col("closed") / col("at_risk"))
        .over(age_window)
        .alias("still_open"),
    )
