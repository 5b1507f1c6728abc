"""Point-in-time snapshots of the complaint fact table, which each daily load overwrites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casemart.catalog import job
from casemart.defaults import AS_OF_TIME
from casemart.functions.times import timestamp_literal
from casemart.history.versions import get_latest_versions
from casemart.plans.complaint_facts import build_complaint_facts
from casemart.runtime import materialize
from casemart.sources.tables import read_table, read_tables
from casemart.warehouse.layouts import COMPLAINT_FACTS
from casemart.warehouse.validation import conform_to_schema


@job
def complaint_facts_as_of(
    spark: SparkSession, source_dir: str, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Rebuild the complaint facts as if loaded at `moment`, to audit previously reported figures.

    Complaints are reconstructed from the change feed. Steps and accounts have no feed, so those
    created before `moment` use their current values. A step may be backdated by days, but ids
    increase in insertion order, so the first step created and updated at or after `moment` gives
    an exclusive upper bound on the ids visible to the load.
    """
    cutoff = timestamp_literal(moment)
    changes = read_table(spark, source_dir, "complaint_changes").filter(
        col("updated_at") < cutoff
    )
    complaints = materialize(
        get_latest_versions(changes, "user_id", "type", "status", "deleted_at")
    )
    status_log, *accounts = read_tables(
        spark, source_dir, "complaint_processes", "users", "admins"
    )
    steps, users, admins = (
        table.filter(col("created_at") < cutoff) for table in (status_log, *accounts)
    )
    later_steps = status_log.filter(
        (col("created_at") >= cutoff) & (col("updated_at") >= cutoff)
    )
    if (cutoff_id := later_steps.agg(F.min("id")).first()[0]) is not None:
        steps = steps.filter(col("id") < cutoff_id)
    facts = build_complaint_facts(complaints, steps, users, admins)
    return conform_to_schema(
        facts.withColumn("updated_at", cutoff), COMPLAINT_FACTS.schema
    )
