"""The complaint fact table, at a grain of one row per process step.

Measures are computed over the full source tables, including soft-deleted and unmatched rows, and
repeat on every row they apply to. They are non-additive: summing them gives wrong totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, lower, struct, zeroifnull

from casemart.functions.vocabulary import (
    IN_PROGRESS,
    PRIVATE,
    PUBLIC,
    REJECTED,
    RESOLVED,
    VERIFICATION,
    has_status,
    has_type,
    is_deleted,
    warehouse_id,
)
from casemart.operators.joins import attach_totals, lookup_join, small_lookup_join
from casemart.operators.skew import HotKeys, find_hot_keys
from casemart.plans.status_log import (
    closed_at,
    last_step,
    get_latest_steps,
    process_time,
    verified_at,
)
from casemart.runtime import call_concurrently, materialize
from casemart.sources.tables import keyed
from casemart.warehouse.layouts import COMPLAINT_FACTS

# Maps each counter column to the status it counts. Pending complaints have no counter.
STATUS_COUNTERS = {
    "sum_verification": VERIFICATION,
    "sum_onprogress": IN_PROGRESS,
    "sum_resolved": RESOLVED,
    "sum_rejected": REJECTED,
}
COUNTERS = (
    "total_complaints",
    *STATUS_COUNTERS,
    "sum_deleted",
    "sum_public",
    "sum_private",
)


def complaint_counter_conditions() -> dict[str, Column]:
    """Return the predicate for each counter over the complaints table."""
    return {
        "total_complaints": lit(True),
        "sum_deleted": is_deleted(),
        "sum_public": has_type(PUBLIC),
        "sum_private": has_type(PRIVATE),
    }


def status_counter_conditions() -> dict[str, Column]:
    """Return the predicate for each status counter, to apply to a complaint's latest step."""
    return {name: has_status(status) for name, status in STATUS_COUNTERS.items()}


def compute_complaint_counters(complaints: DataFrame) -> DataFrame:
    """Return one row with the total, deleted, public and private complaint counts."""
    return _count_by_condition(complaints, complaint_counter_conditions())


def compute_status_counters(steps: DataFrame) -> DataFrame:
    """Return one row that counts complaints by the status of their latest step."""
    return _count_by_condition(
        get_latest_steps(steps, "status"), status_counter_conditions()
    )


def with_counters(df: DataFrame, complaints: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the eight global counters to every row."""
    df = attach_totals(df, compute_complaint_counters(complaints))
    return attach_totals(df, compute_status_counters(steps))


def _count_by_condition(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    return df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def max_complaint_id() -> Column:
    """Aggregate to the max complaint id, ignoring case. Ids are random, so max is not latest."""
    return F.max(struct(lower("id").alias("folded"), "id"))["id"]


def compute_user_rollups(complaints: DataFrame) -> DataFrame:
    """Aggregate outcomes per user from `complaints.status`, which can disagree with the log."""
    return complaints.groupBy("user_id").agg(
        count_if(has_status(REJECTED)).alias("user_rejected_complaints"),
        count_if(has_status(RESOLVED)).alias("user_resolved_complaints"),
        max_complaint_id().alias("last_complaints"),
    )


def with_reporter(
    complaints: DataFrame, reporters: DataFrame, how: str = "inner"
) -> DataFrame:
    """Select each complaint's `complaint_id` and `user_id`, and join `reporters` on `user_id`."""
    complaint_keys = keyed(complaints, "complaint_id", "user_id")
    return lookup_join(
        complaint_keys, reporters, "user_id", how, spread_by="complaint_id"
    )


def join_steps(
    steps: DataFrame,
    complaints: DataFrame,
    admins: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join steps, keyed by `complaint_process_id`, to lookups on `complaint_id` and `admin_id`."""
    step_key = "complaint_process_id"
    df = keyed(steps, step_key, "complaint_id", "admin_id", "status", "created_at")
    df = lookup_join(df, complaints, "complaint_id", how, spread_by=step_key, hot=hot)
    return small_lookup_join(df, admins, "admin_id", how, spread_by=step_key)


def build_complaint_facts(
    complaints: DataFrame, steps: DataFrame, users: DataFrame, admins: DataFrame
) -> DataFrame:
    """Build fact rows, without `updated_at`, for steps whose complaint, reporter and admin exist.

    The status log is read twice: once for a materialized per-complaint summary, which provides the
    durations and status counters, and once for the fact rows. Measures are attached per user, then
    per complaint, so the steps are joined only once.
    """
    summary = steps.groupBy("complaint_id").agg(
        last_step("status")["status"].alias("status"), verified_at(), closed_at()
    )
    reporters = compute_user_rollups(complaints).join(
        keyed(users, "user_id"), "user_id"
    )
    # Each of these calls blocks on a Spark job, so run them concurrently.
    summary, complaint_reporters, hot = call_concurrently(
        steps.sparkSession,
        lambda: materialize(
            summary.select("complaint_id", "status", process_time().alias("days"))
        ),
        lambda: with_reporter(complaints, reporters),
        lambda: find_hot_keys(steps, "complaint_id"),
    )
    complaint_measures = complaint_reporters.join(
        summary.drop("status"), "complaint_id", "left"
    )
    complaint_measures = complaint_measures.withColumn(
        "process_time", zeroifnull("days")
    )
    facts = join_steps(steps, complaint_measures, keyed(admins, "admin_id"), hot=hot)
    facts = facts.withColumn("complaint_id", warehouse_id("complaint_id"))
    for counters in (
        compute_complaint_counters(complaints),
        _count_by_condition(summary, status_counter_conditions()),
    ):
        facts = attach_totals(facts, counters)
    return facts.select(*COMPLAINT_FACTS.staged_schema.names)
