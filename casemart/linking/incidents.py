"""Cluster complaints that report the same incident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, posexplode, struct, when

from casemart.catalog import job
from casemart.functions.text import digest, folded
from casemart.functions.times import seconds_between
from casemart.functions.vocabulary import is_deleted
from casemart.operators.components import with_component_totals
from casemart.operators.ordered import OrderedGroups, last_known, previous_row
from casemart.sources.tables import keyed, read_table

# Shorter values, such as '-' or 'NA', are too generic to use as match keys.
MIN_MATCH_KEY_LENGTH = 10


def group_incidents(complaints: DataFrame, within_hours: int) -> DataFrame:
    """Return each complaint with its incident's first complaint id, start time and size.

    Complaints with the same address or description are sessionized with a maximum gap of
    `within_hours`. Linking each complaint to the first in its session gives the same connected
    components as linking all pairs within that gap.
    """
    key_values = array(folded("address"), folded("description"))
    match_keys = complaints.select(
        "id", "created_at", posexplode(key_values).alias("kind", "value")
    )
    match_keys = match_keys.filter(length("value") >= MIN_MATCH_KEY_LENGTH).withColumn(
        "value", digest("value")
    )
    within_gap = (
        seconds_between("previous.created_at", "created_at") <= within_hours * 3600
    )
    sessions = (
        OrderedGroups.of(match_keys, ["value", "kind"], ["created_at", "id"])
        .with_columns(previous=previous_row("created_at"))
        .with_columns(run_start=last_known(when(within_gap, None).otherwise(col("id"))))
        .rows
    )
    first_complaint = F.min(struct("created_at", "complaint_id"))
    return with_component_totals(
        keyed(complaints, "complaint_id", "created_at"),
        "complaint_id",
        sessions.select("id", "run_start"),
        first_complaint["complaint_id"].alias("incident_id"),
        first_complaint["created_at"].alias("started_at"),
        count("*").alias("incident_size"),
    ).drop("created_at")


@job
def incident_clusters(
    spark: SparkSession, source_dir: str, within_hours: int = 72
) -> DataFrame:
    """Cluster complaints linked by the same address or description within a time window."""
    complaints = read_table(spark, source_dir, "complaints")
    return group_incidents(complaints.filter(~is_deleted()), within_hours)
