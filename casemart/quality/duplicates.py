"""Checks for duplicate complaints and warehouse id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, zeroifnull

from casemart.catalog import job
from casemart.functions.text import digest, folded
from casemart.functions.times import seconds_between
from casemart.functions.vocabulary import ID_PREFIX, warehouse_id
from casemart.operators.ordered import OrderedGroups, previous_row
from casemart.sources.tables import keyed, read_table, read_tables


@job
def repeat_submissions(
    spark: SparkSession, source_dir: str, within_hours: int = 24
) -> DataFrame:
    """Find complaints that a user resubmitted with the same normalized text within `within_hours`."""
    complaints = read_table(spark, source_dir, "complaints")
    normalized = complaints.select(
        "id", "user_id", "created_at", folded("description").alias("text")
    )
    candidates = normalized.filter(isnotnull("user_id") & (col("text") != ""))
    candidates = candidates.withColumn("text", digest("text"))
    groups = OrderedGroups.of(candidates, ["user_id", "text"], ["created_at", "id"])
    pairs = groups.with_columns(previous=previous_row("id", "created_at")).rows.select(
        col("id").alias("complaint_id"),
        col("previous.id").alias("previous_id"),
        "user_id",
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
    )
    return pairs.filter(col("gap_seconds") <= within_hours * 3600)


@job
def id_prefix_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find complaint pairs whose prefixed and unprefixed ids map to the same warehouse id."""
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    has_prefix = col("id").startswith(ID_PREFIX)
    unprefixed = complaints.filter(~has_prefix).select(
        warehouse_id("id").alias("warehouse_id"),
        col("id").alias("bare_id"),
        col("user_id").alias("bare_user_id"),
    )
    prefixed = keyed(complaints.filter(has_prefix), "warehouse_id", "user_id")
    collisions = unprefixed.join(prefixed, "warehouse_id")

    references_prefixed_id = col("complaint_id").startswith(ID_PREFIX)
    step_counts = steps.groupBy(warehouse_id("complaint_id").alias("warehouse_id")).agg(
        count_if(references_prefixed_id).alias("prefixed_steps"),
        count_if(~references_prefixed_id).alias("bare_steps"),
    )
    return collisions.join(step_counts, "warehouse_id", "left").select(
        "warehouse_id",
        "bare_id",
        zeroifnull("prefixed_steps").alias("prefixed_steps"),
        zeroifnull("bare_steps").alias("bare_steps"),
        coalesce(col("user_id") == col("bare_user_id"), lit(False)).alias("same_user"),
    )
