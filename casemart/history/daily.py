"""The complaint dimension built from the change feed, with the latest version per complaint per day.

The daily job only captures a snapshot at run time. The feed also includes changes made later that
day and versions that have since been overwritten.
"""

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
)
from pyspark.sql.types import StructField, StructType

from casemart.catalog import job
from casemart.defaults import RUN_DATE, RUN_TIME
from casemart.functions.text import empty_as_null
from casemart.functions.times import in_date_range
from casemart.functions.vocabulary import warehouse_id
from casemart.history.versions import VERSION_ORDER
from casemart.operators.groups import latest_per_key
from casemart.runtime import materialize, new_output_path
from casemart.sources.schemas import INTEGER, TEXT
from casemart.sources.tables import read_table
from casemart.warehouse.layouts import DIM_COMPLAINTS
from casemart.warehouse.stores import UPDATED_DATE, DailyTable
from casemart.warehouse.validation import validate_rows

# Prefixing can cause `id` collisions, so `source_id` preserves the original id.
HISTORY_SCHEMA = StructType(
    [
        StructField("change_id", INTEGER),
        *DIM_COMPLAINTS.schema,
        StructField("source_id", TEXT),
    ]
)


def build_history_rows(changes: DataFrame) -> DataFrame:
    """Map each change record to the history schema and add the partition date."""
    cleaned_columns = {
        name: empty_as_null(name) for name in ("description", "address", "type")
    }
    versions = changes.withColumns(
        {**cleaned_columns, "source_id": col("id"), "id": warehouse_id("id")}
    )
    return versions.select(
        *HISTORY_SCHEMA.names, to_date("updated_at").alias(UPDATED_DATE)
    )


def get_latest_daily_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["source_id", UPDATED_DATE], VERSION_ORDER)


def _collect_updated_dates(versions: DataFrame) -> list[date]:
    return versions.agg(collect_set(to_date("updated_at"))).first()[0]


class ComplaintHistory:
    """The complaint history table, partitioned by day."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        path = (
            f"{output_dir or new_output_path(spark, 'history')}/dim_complaints_history"
        )
        self.table = DailyTable(spark, path, HISTORY_SCHEMA)

    def rebuild(self, changes: DataFrame) -> None:
        """Rebuild the history from `changes`, replacing all existing partitions."""
        versions = build_history_rows(changes)
        validate_rows(versions, HISTORY_SCHEMA)
        self.table.replace_days(
            get_latest_daily_versions(versions), covering=self.table.days()
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge `changes` idempotently, rewriting only the affected partitions."""
        versions = build_history_rows(changes)
        validate_rows(versions, HISTORY_SCHEMA)
        self.table.finish_rewrite()
        existing = self.table.read_days(_collect_updated_dates(versions))
        self.table.rewrite_days(get_latest_daily_versions(existing.union(versions)))

    def effect_of(self, changes: DataFrame) -> DataFrame:
        """Count the rows that merging `changes` would add and replace in each daily partition."""
        keys = ("source_id", UPDATED_DATE)
        version = struct(*VERSION_ORDER)
        incoming = (
            build_history_rows(changes)
            .groupBy(*keys)
            .agg(F.max(version).alias("offered"))
        )
        existing = self.table.read_days(_collect_updated_dates(changes)).select(
            *keys, version.alias("stored")
        )
        merge_flags = incoming.join(existing, list(keys), "left").select(
            UPDATED_DATE,
            isnull("stored").alias("adds"),
            (col("offered") > col("stored")).alias("replaces"),
        )
        existing_row_dates = self.table.read_days(self.table.days()).select(
            UPDATED_DATE
        )
        rows_before = count_if(isnull("adds"))
        rows_added = count_if("adds")
        return (
            merge_flags.unionByName(existing_row_dates, allowMissingColumns=True)
            .groupBy(UPDATED_DATE)
            .agg(
                rows_before.alias("rows_before"),
                rows_added.alias("rows_added"),
                count_if("replaces").alias("rows_replaced"),
                (rows_before + rows_added).alias("rows_after"),
                (count("adds") > 0).alias("touched"),
            )
        )

    def read(self, first_day: date) -> DataFrame:
        return self.table.read(first_day).drop("source_id")


@job
def dim_complaints_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history table with each day's latest version of every changed complaint."""
    history = ComplaintHistory(spark, output_dir)
    history.rebuild(read_table(spark, source_dir, "complaint_changes"))
    return history.read(date.min)


@job
def late_change_repair(
    spark: SparkSession,
    source_dir: str,
    captured_since: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge newly captured changes into their daily partitions and report row counts per day.

    If the history table does not exist, it is first built from the changes captured earlier.
    """
    changes = read_table(spark, source_dir, "complaint_changes")
    is_new = in_date_range("captured_at", captured_since)
    history = ComplaintHistory(spark, output_dir)
    history.table.finish_rewrite()
    if not history.table.exists():
        history.rebuild(changes.filter(~is_new))
    report = materialize(history.effect_of(changes.filter(is_new)))
    history.merge(changes.filter(is_new))
    return report


@job
def missed_changes_audit(
    spark: SparkSession, source_dir: str, run_time: time = RUN_TIME
) -> DataFrame:
    """Count, per day, the changed complaints that a run at `run_time` would miss or leave stale.

    A complaint is complete if the run captured all its changes for the day, missed if it captured
    none, and stale otherwise.
    """
    changes = read_table(spark, source_dir, "complaint_changes")
    updated_date = to_date("updated_at")
    offset = timedelta(
        hours=run_time.hour, minutes=run_time.minute, seconds=run_time.second
    )
    run_at = col(UPDATED_DATE).cast("timestamp_ntz") + lit(offset)
    complaints = (
        changes.select("id", *VERSION_ORDER, "deleted_at")
        .distinct()
        .groupBy("id", updated_date.alias(UPDATED_DATE))
        .agg(
            count("*").alias("versions"),
            F.min("updated_at").alias("first_at"),
            F.max(struct(*VERSION_ORDER, "deleted_at")).alias("last"),
        )
    )
    first_captured = col("first_at") < run_at
    last_captured = col("last.updated_at") < run_at
    return complaints.groupBy(UPDATED_DATE).agg(
        F.sum("versions").alias("versions"),
        count("*").alias("complaints"),
        count_if(last_captured).alias("complete"),
        count_if(first_captured & ~last_captured).alias("stale"),
        count_if(~first_captured).alias("missed"),
        count_if(~last_captured & isnotnull("last.deleted_at")).alias("missed_deletes"),
    )
