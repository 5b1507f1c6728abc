"""Read the change data capture (CDC) feed, in which each row is a full version of a complaint.

Versions can be late, out of order or duplicated, so nothing here depends on arrival order.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lower, struct, when

from casemart.catalog import job
from casemart.defaults import AS_OF_TIME
from casemart.functions.columns import ColumnOrName
from casemart.functions.times import timestamp_literal
from casemart.functions.vocabulary import is_deleted
from casemart.operators.groups import latest_per_key
from casemart.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_count,
)
from casemart.operators.skew import find_hot_keys
from casemart.sources.tables import read_table
from casemart.warehouse.stores import publish_snapshot

VERSION_ORDER = ("updated_at", "change_id")


def get_latest_versions(changes: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `id`, `updated_at`, `change_id` and `columns` from the latest version of each id."""
    return latest_per_key(
        changes.select("id", *VERSION_ORDER, *columns), ["id"], VERSION_ORDER
    )


def get_complaints_as_of(changes: DataFrame, moment: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the complaints that existed just before `moment`.

    `known_then` is false for late-arriving versions, captured at or after `moment`.
    """
    value_cols = ("user_id", "description", "type", "status", "total_likes")
    prior_changes = changes.filter(col("updated_at") < timestamp_literal(moment))
    snapshot = get_latest_versions(
        prior_changes, *value_cols, "deleted_at", "captured_at"
    ).filter(~is_deleted())
    known_then = (col("captured_at") < timestamp_literal(moment)).alias("known_then")
    return snapshot.select("id", "change_id", *value_cols, "updated_at", known_then)


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same status, type and deleted flag into one row."""
    state = struct(
        lower("status").alias("status"),
        lower("type").alias("type"),
        is_deleted().alias("is_deleted"),
    )
    versions = changes.select("id", *VERSION_ORDER, state.alias("state")).distinct()
    is_period_start = ~col("state").eqNullSafe(col("previous.state"))
    numbered_versions = (
        OrderedGroups.of(versions, ["id"], VERSION_ORDER, find_hot_keys(changes, "id"))
        .with_columns(previous=previous_row("state"), next=next_row("updated_at"))
        .with_columns(period_no=running_count(is_period_start))
        .rows
    )
    is_current = bool_or(isnull("next"))
    periods = numbered_versions.groupBy("id", "period_no", "state").agg(
        F.min("updated_at").alias("valid_from"),
        when(~is_current, F.max("next.updated_at")).alias("valid_to"),
        count("*").alias("versions"),
        is_current.alias("is_current"),
    )
    return periods.select(
        "id", "period_no", "state.*", "valid_from", "valid_to", "versions", "is_current"
    )


@job
def complaints_as_of(
    spark: SparkSession, source_dir: str, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Reconstruct the complaints table as of a past point in time."""
    return get_complaints_as_of(
        read_table(spark, source_dir, "complaint_changes"), moment
    )


@job
def complaint_validity_periods(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the complaints as a slowly changing dimension, with a validity period per state."""
    periods = build_validity_periods(read_table(spark, source_dir, "complaint_changes"))
    return publish_snapshot(periods, "dim_complaint_periods", output_dir)
