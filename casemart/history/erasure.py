"""PII erasure for deleted accounts and complaints across all daily partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, greatest, isnotnull, lit, when

from casemart.catalog import job
from casemart.functions.vocabulary import is_deleted
from casemart.history.daily import ComplaintHistory
from casemart.history.versions import get_latest_versions
from casemart.operators.joins import small_lookup_join
from casemart.plans.backfill import backfill
from casemart.runtime import call_concurrently, materialize
from casemart.sources.tables import keyed, read_tables
from casemart.warehouse.layouts import DIM_USERS
from casemart.warehouse.star import Warehouse
from casemart.warehouse.stores import UPDATED_DATE, DailyTable

ACCOUNT_PII_COLUMNS = ("name", "email", "telephone_number")
COMPLAINT_PII_COLUMNS = ("description", "address")


def find_complaints_to_erase(changes: DataFrame, deleted_users: DataFrame) -> DataFrame:
    """Return the `source_id` of complaints whose latest version is deleted or has a deleted user."""
    user_flags = keyed(deleted_users, "user_id", lit(True).alias("has_withdrawn"))
    latest = get_latest_versions(changes, "user_id", "deleted_at")
    flagged = small_lookup_join(latest, user_flags, "user_id", "left", spread_by="id")
    return keyed(flagged.filter(is_deleted() | col("has_withdrawn")), "source_id")


def erase_pii(
    table: DailyTable, keys_to_erase: DataFrame, pii_columns: Sequence[str]
) -> DataFrame:
    """Set `pii_columns` to null in rows matching `keys_to_erase`, a single column of distinct keys.

    Only partitions that still contain PII for those keys are rewritten, and an interrupted erasure
    is completed by the next run. Returns the updated table, with matching rows flagged as `erased`.
    """
    (join_key,) = keys_to_erase.columns
    erasure_flags = keys_to_erase.withColumn("erased", lit(True))

    def read_with_erasure_flag(days: list[date]) -> DataFrame:
        df = small_lookup_join(
            table.read_days(days),
            erasure_flags,
            join_key,
            "left",
            spread_by="updated_at",
        )
        return df.fillna({"erased": False})

    table.finish_rewrite()
    has_pii = greatest(*map(isnotnull, pii_columns))
    rows_to_erase = read_with_erasure_flag(table.days()).filter(col("erased") & has_pii)
    if affected_days := rows_to_erase.agg(collect_set(UPDATED_DATE)).first()[0]:
        redacted_columns = {
            name: when(~col("erased"), col(name)) for name in pii_columns
        }
        table.rewrite_days(
            read_with_erasure_flag(affected_days).withColumns(redacted_columns)
        )
    return read_with_erasure_flag(table.days())


@job
def erase_deleted_personal_data(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase the PII of deleted accounts and complaints from the user dimension and history table.

    Complaints filed by a deleted account are included. Rows are retained, with names, contact
    details, descriptions and addresses set to null. Missing tables are first built from the source.
    """
    users, changes = read_tables(spark, source_dir, "users", "complaint_changes")
    warehouse = Warehouse.at(spark, warehouse_dir)
    deleted_users = users.filter(is_deleted()).select("id")

    def erase_accounts() -> DataFrame:
        table = warehouse.dimension(DIM_USERS)
        if not table.exists():
            backfill(warehouse, source_dir, layouts=[DIM_USERS])
        redacted = erase_pii(table, deleted_users, ACCOUNT_PII_COLUMNS)
        return _build_erasure_report(
            redacted, DIM_USERS.table, "id", ACCOUNT_PII_COLUMNS
        )

    def erase_complaints() -> DataFrame:
        history = ComplaintHistory(spark, warehouse.root)
        if not history.table.exists():
            history.rebuild(changes)
        keys_to_erase = materialize(find_complaints_to_erase(changes, deleted_users))
        redacted = erase_pii(history.table, keys_to_erase, COMPLAINT_PII_COLUMNS)
        return _build_erasure_report(
            redacted, "dim_complaints_history", "change_id", COMPLAINT_PII_COLUMNS
        )

    accounts, complaints = call_concurrently(spark, erase_accounts, erase_complaints)
    return accounts.unionByName(complaints, allowMissingColumns=True)


def _build_erasure_report(
    df: DataFrame, dimension: str, id_column: str, pii_columns: Sequence[str]
) -> DataFrame:
    return df.select(
        lit(dimension).alias("dimension"),
        col(id_column).alias("row_id"),
        UPDATED_DATE,
        "erased",
        *pii_columns,
    )
