"""Aggregations over the status log, where each row is one processing step of a complaint.

These use aggregates rather than window functions, so a complaint with a very large number of steps
is partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when, zeroifnull

from casemart.functions.times import days_between
from casemart.functions.vocabulary import (
    CLOSED_STATUSES,
    RESPONSE_STATUSES,
    VERIFICATION,
    has_status,
)
from casemart.operators.ordered import OrderedGroups

STEP_ORDER = ("created_at", "id")
"""Sort key for steps. Both columns are needed, as steps can arrive late or share a timestamp."""


def last_step(*columns: str) -> Column:
    """Aggregate to a struct of the latest step's `created_at`, `id` and the given columns."""
    return F.max(struct(*STEP_ORDER, *columns)).alias("last_step")


def step_time_if_status(*statuses: str) -> Column:
    """Return the step's `created_at` if its status is in `statuses`, otherwise null."""
    return when(has_status(*statuses), col("created_at"))


def first_response_at() -> Column:
    """Aggregate to the timestamp of the first officer response."""
    return F.min(step_time_if_status(*RESPONSE_STATUSES)).alias("first_response_at")


def verified_at() -> Column:
    """Aggregate to the timestamp of the latest verification."""
    return F.max(step_time_if_status(VERIFICATION)).alias("verified_at")


def closed_at() -> Column:
    """Aggregate to the timestamp of the latest resolution or rejection."""
    return F.max(step_time_if_status(*CLOSED_STATUSES)).alias("closed_at")


def process_days() -> Column:
    """Return calendar days from `verified_at` to `closed_at`; negative if reverified after closing."""
    return days_between("verified_at", "closed_at")


def process_time() -> Column:
    """Return `process_days` as stored in the fact table: a double, 0 if either milestone is null."""
    return zeroifnull(process_days()).cast("double")


def aggregate_by_complaint(steps: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate steps by `complaint_id`, excluding rows where it is null."""
    return (
        steps.filter(isnotnull("complaint_id")).groupBy("complaint_id").agg(*aggregates)
    )


def get_latest_steps(steps: DataFrame, *columns: str) -> DataFrame:
    """Return the latest step per `complaint_id`. Null ids are treated as a single group."""
    latest = steps.groupBy("complaint_id").agg(last_step(*columns))
    return latest.select("complaint_id", "last_step.*")


def compute_milestones(steps: DataFrame) -> DataFrame:
    """Compute `verified_at` and `closed_at` for complaints that have at least one of them."""
    milestone_steps = steps.filter(has_status(VERIFICATION, *CLOSED_STATUSES))
    return aggregate_by_complaint(milestone_steps, verified_at(), closed_at())


def group_ordered_steps(steps: DataFrame) -> OrderedGroups:
    """Group steps by complaint and order them so that consecutive steps can be compared."""
    return OrderedGroups.of(
        steps.filter(isnotnull("complaint_id")), ["complaint_id"], STEP_ORDER
    )
