"""Current-state tables maintained by incremental upserts instead of full rebuilds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from casemart.catalog import job
from casemart.defaults import RUN_DATE
from casemart.functions.times import in_date_range
from casemart.history.versions import VERSION_ORDER
from casemart.operators.groups import latest_per_key
from casemart.operators.joins import small_lookup_join
from casemart.plans.status_log import (
    closed_at,
    last_step,
    aggregate_by_complaint,
    verified_at,
)
from casemart.runtime import materialize, new_output_path
from casemart.sources.schemas import INTEGER, SCHEMAS, TEXT, TIMESTAMP, build_schema
from casemart.sources.tables import read_table, read_tables
from casemart.warehouse.stores import (
    REVISION,
    KeyedTable,
    partition_values,
    read_partitions,
    replace_partition,
)


class CurrentComplaints:
    """A replica of the complaints table, kept in sync with the change feed."""

    COLUMNS = SCHEMAS["complaints"].names

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        path = f"{output_dir or new_output_path(spark, 'current')}/current_complaints"
        schema = StructType([*SCHEMAS["complaints"], StructField("action", TEXT)])
        self.table = KeyedTable(spark, path, schema, ("id",))

    def seed(self, complaints: DataFrame) -> None:
        """Initialise the table from `complaints`, unless it already exists."""
        if self.table.next_revision() == 0:
            self.table.upsert(complaints.withColumn("action", lit("inserted")), 0)

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert each id's latest version if it is new or strictly later than the existing row.

        Returns the merged table, with each row's merge outcome in `action`.
        """
        revision = self.table.next_revision()
        existing = self.table.read().select("id", col("updated_at").alias("stored_at"))
        latest = latest_per_key(
            changes.select(*self.COLUMNS, "change_id"), ["id"], VERSION_ORDER
        )
        is_new = isnull("stored_at")
        upserts = latest.join(existing, "id", "left").filter(
            is_new | (col("updated_at") > col("stored_at"))
        )
        self.table.upsert(
            upserts.withColumn("action", _upsert_action(is_new)), revision
        )
        return _read_upsert_result(self.table, revision)


class ComplaintStates:
    """A state table of each complaint's step count, latest status and milestones.

    A ledger records processed steps for deduplication, since a step is redelivered whenever it is
    edited or a refresh is rerun. New steps are merged into their complaint's state, and complaints
    with an edited step are recomputed from the ledger. The ledger is written last and acts as the
    commit: if a refresh is interrupted, the next one starts from the same state and overwrites the
    uncommitted revision.
    """

    STEP = build_schema(
        id=INTEGER, complaint_id=TEXT, status=TEXT, created_at=TIMESTAMP
    )
    SCHEMA = build_schema(
        complaint_id=TEXT,
        steps=INTEGER,
        last_step=StructType()
        .add("created_at", TIMESTAMP)
        .add("id", INTEGER)
        .add("status", TEXT),
        verified_at=TIMESTAMP,
        closed_at=TIMESTAMP,
        action=TEXT,
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        base_dir = output_dir or new_output_path(spark, "states")
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{base_dir}/complaint_states", self.SCHEMA, ("complaint_id",)
        )
        self.ledger = f"{base_dir}/counted_steps"

    def refreshes(self) -> int:
        return len(partition_values(self.spark, self.ledger, REVISION))

    def refresh(self, steps: DataFrame) -> DataFrame:
        """Apply the new or edited rows in `steps` and return the full updated state."""
        revision = self.refreshes()
        steps = steps.select(*self.STEP.names)
        if revision:
            steps = materialize(self._changed(steps, revision))
            self.table.upsert(self._merged(steps, revision), revision)
        else:
            self.table.upsert(
                _aggregate_steps(steps).withColumn("action", lit("inserted")), revision
            )
        replace_partition(
            steps.select(*self.STEP.names), self.ledger, REVISION, revision
        )

        states = _read_upsert_result(self.table, revision).filter("steps > 0")
        return states.select(
            "complaint_id",
            "steps",
            col("last_step.id").alias("latest_step_id"),
            col("last_step.status").alias("latest_status"),
            "verified_at",
            "closed_at",
            "action",
        )

    def _counted(self, num_revisions: int) -> DataFrame:
        schema = StructType([*self.STEP, StructField(REVISION, INTEGER)])
        return read_partitions(
            self.spark, self.ledger, schema, REVISION, range(num_revisions)
        )

    def _changed(self, steps: DataFrame, revision: int) -> DataFrame:
        """Return new or edited steps, with their previous ledger values in `counted` (null if new).

        Ids increase in insertion order, so a lower bound lets the scan skip most of the ledger.
        """
        recent_entries = self._counted(revision).filter(
            col("id") >= steps.agg(F.min("id")).scalar()
        )
        latest_entries = latest_per_key(
            recent_entries.join(steps, "id", "left_semi"), ["id"], [REVISION]
        )
        step_struct = struct(*self.STEP.names)
        joined = steps.join(
            latest_entries.select("id", step_struct.alias("counted")), "id", "left"
        )
        return joined.filter(~step_struct.eqNullSafe(col("counted")))

    def _merged(self, changed_steps: DataFrame, revision: int) -> DataFrame:
        """Compute the new state of each complaint that has or previously had a changed step."""
        complaint_ids = expr(
            "explode(array(complaint_id, counted.complaint_id)) AS complaint_id"
        )
        prior_states = self.table.read(
            before=revision, matching=changed_steps.select(complaint_ids)
        )
        steps = changed_steps.drop("counted")
        edited_steps = changed_steps.filter(isnotnull("counted"))
        if not edited_steps.isEmpty():
            recompute_ids = materialize(edited_steps.select(complaint_ids).distinct())
            incremental_steps = small_lookup_join(
                steps, recompute_ids, "complaint_id", "left_anti", spread_by="id"
            )
            steps = incremental_steps.unionByName(
                self._all_steps(recompute_ids, steps, revision)
            )
            reset_states = prior_states.join(recompute_ids, "complaint_id").select(
                "complaint_id", REVISION
            )
            prior_states = prior_states.join(recompute_ids, "complaint_id", "left_anti")
            prior_states = prior_states.unionByName(
                reset_states, allowMissingColumns=True
            )
        return aggregate_by_complaint(
            prior_states.unionByName(_aggregate_steps(steps), allowMissingColumns=True),
            zeroifnull(F.sum("steps")).alias("steps"),
            *(
                F.max(name).alias(name)
                for name in ("last_step", "verified_at", "closed_at")
            ),
            _upsert_action(count(REVISION) == 0).alias("action"),
        )

    def _all_steps(
        self, complaints: DataFrame, changed_steps: DataFrame, revision: int
    ) -> DataFrame:
        """Return the current steps of `complaints`. Edits can move a step to another complaint."""

        def filter_to_complaints(steps: DataFrame) -> DataFrame:
            return small_lookup_join(
                steps, complaints, "complaint_id", "left_semi", spread_by="id"
            )

        versions = self._counted(revision).union(
            changed_steps.select(*self.STEP.names, lit(revision))
        )
        candidates = versions.join(
            filter_to_complaints(versions).select("id"), "id", "left_semi"
        )
        return filter_to_complaints(
            latest_per_key(candidates, ["id"], [REVISION])
        ).drop(REVISION)


def _aggregate_steps(steps: DataFrame) -> DataFrame:
    step_count = count("*").alias("steps")
    return aggregate_by_complaint(
        steps, step_count, last_step("status"), verified_at(), closed_at()
    )


def _upsert_action(is_new: Column) -> Column:
    return when(is_new, "inserted").otherwise("updated")


def _read_upsert_result(table: KeyedTable, revision: int) -> DataFrame:
    action = when(col(REVISION) == revision, col("action")).otherwise("kept")
    return table.read(before=revision + 1).withColumn("action", action).drop(REVISION)


@job
def complaints_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the current complaints, ignoring duplicate and stale versions."""
    complaints, changes = read_tables(
        spark, source_dir, "complaints", "complaint_changes"
    )
    current = CurrentComplaints(spark, output_dir)
    current.seed(complaints)
    return current.merge(changes)


@job
def complaint_state_refresh(
    spark: SparkSession,
    source_dir: str,
    updated_since: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each complaint's latest status and milestones from recent step changes.

    If the state table does not exist, it is first built from the earlier steps.
    """
    steps = read_table(spark, source_dir, "complaint_processes")
    is_recent = in_date_range("updated_at", updated_since)
    states = ComplaintStates(spark, output_dir)
    if not states.refreshes():
        states.refresh(steps.filter(~is_recent))
    return states.refresh(steps.filter(is_recent))
