"""Intermediate transformations used to build a dimension's daily partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from casemart.catalog import job
from casemart.defaults import RUN_DATE
from casemart.functions.phones import is_local, parse_phone_number
from casemart.functions.times import in_date_range
from casemart.functions.vocabulary import warehouse_id
from casemart.sources.tables import read_table
from casemart.warehouse.layouts import DIM_COMPLAINTS


@job
def complaint_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the complaint dimension's columns from the source table, before any cleaning."""
    return read_table(spark, source_dir, "complaints").select(
        *DIM_COMPLAINTS.schema.names
    )


@job
def update_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each step's partition date, both as a date and as a midnight timestamp."""
    updated_date = to_date("updated_at")
    return read_table(spark, source_dir, "complaint_processes").select(
        "id",
        "updated_at",
        updated_date.alias("updated_date"),
        updated_date.cast("timestamp_ntz").alias("day_start"),
    )


@job
def daily_slice(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw process steps last updated on the run date."""
    steps_df = read_table(spark, source_dir, "complaint_processes")
    return steps_df.filter(in_date_range("updated_at", run_date, run_date))


@job
def warehouse_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each complaint's source ID to its prefixed warehouse ID."""
    complaints_df = read_table(spark, source_dir, "complaints")
    return complaints_df.select("id", warehouse_id("id").alias("warehouse_id"))


@job
def local_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users whose phone number has a local prefix."""
    users_df = read_table(spark, source_dir, "users")
    return users_df.filter(is_local("telephone_number")).select(
        "id", "telephone_number"
    )


@job
def phone_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each local phone number with its integer value, or null if parsing fails."""
    return local_phones(spark, source_dir).withColumn(
        "value", parse_phone_number("telephone_number")
    )
