"""Reports on complaint volume and distinct reporter counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    substring,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from casemart.catalog import job
from casemart.functions.vocabulary import is_deleted, known_status, visibility
from casemart.operators.joins import attach_totals
from casemart.plans.status_log import STEP_ORDER, aggregate_by_complaint
from casemart.sources.tables import keyed, read_table, read_tables
from casemart.warehouse.stores import publish_snapshot

# 2^14 registers per sketch, for a standard error below 1%.
SKETCH_BITS = 14
TRAILING_DAYS = 28


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one `report_date` per day from the earliest to the latest `created_at` in `df`."""
    min_date = to_date(F.min("created_at"))
    max_date = to_date(F.max("created_at"))
    date_range = df.agg(
        sequence(unix_date(min_date), unix_date(max_date)).alias("days")
    )
    days = date_range.select(explode("days").alias("day"))
    return days.select(date_from_unix_date("day").alias("report_date"))


@job
def complaint_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new complaints per day and visibility, with 7-day mean, change and running total."""
    complaints = read_table(spark, source_dir, "complaints")
    counts = complaints.groupBy(
        to_date("created_at").alias("report_date"), visibility().alias("visibility")
    ).count()
    labels = complaints.agg(collect_set(visibility()).alias("labels"))
    spine = attach_totals(build_date_spine(complaints), labels).select(
        "report_date", explode("labels").alias("visibility")
    )
    series = spine.join(counts, spine.columns, "left").select(
        *spine.columns, zeroifnull("count").alias("submitted")
    )
    date_window = Window.partitionBy("visibility").orderBy("report_date")
    return series.withColumns(
        {
            "mean_7d": avg("submitted").over(date_window.rowsBetween(-6, 0)),
            "week_change": col("submitted") - lag("submitted", 7).over(date_window),
            "running_total": F.sum("submitted").over(date_window),
        }
    )


@job
def complaint_cube(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish complaint counts by month, visibility and latest status, with all subtotals."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    latest_statuses = aggregate_by_complaint(
        steps,
        known_status(max_by("status", struct(*STEP_ORDER))).alias("latest_status"),
    )
    enriched = keyed(
        complaints,
        "complaint_id",
        substring(to_date("created_at").cast("string"), 1, 7).alias("created_month"),
        visibility().alias("visibility"),
        is_deleted().alias("is_deleted"),
        "user_id",
        "total_likes",
    ).join(latest_statuses, "complaint_id", "left")
    dimensions = ["created_month", "visibility", "latest_status"]
    cube = (
        enriched.fillna("none", "latest_status")
        .cube(*dimensions)
        .agg(
            count("*").alias("complaints"),
            count_if("is_deleted").alias("deleted"),
            count_distinct("user_id").alias("reporters"),
            zeroifnull(F.sum("total_likes")).alias("likes"),
        )
    )
    return publish_snapshot(
        cube.fillna("all", dimensions), "complaint_cube", output_dir
    )


@job
def approx_distinct_reporters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct reporters for each day and its trailing 28-day window.

    Complaints are aggregated once into daily HyperLogLog sketches; only sketches are replicated.
    """
    complaints = read_table(spark, source_dir, "complaints").filter(
        isnotnull("user_id")
    )
    daily = complaints.groupBy(to_date("created_at").alias("day")).agg(
        count("*").alias("complaints"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
    )
    exploded = daily.withColumn(
        "age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
    )
    is_report_date = col("age") == 0
    trailing = exploded.groupBy(date_add("day", "age").alias("report_date")).agg(
        F.max(when(is_report_date, col("complaints"))).alias("complaints"),
        F.max(when(is_report_date, hll_sketch_estimate("sketch"))).alias(
            "reporters_day"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reporters_28d"),
    )
    return trailing.filter(isnotnull("complaints"))
