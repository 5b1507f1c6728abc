"""Completeness checks for source rows that are missing from some or all warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from casemart.catalog import job
from casemart.functions.phones import phone_error_reason
from casemart.operators.groups import union_all
from casemart.operators.joins import small_lookup_join
from casemart.plans.complaint_facts import join_steps, with_reporter
from casemart.plans.status_log import aggregate_by_complaint
from casemart.sources.tables import keyed, read_table, read_tables
from casemart.warehouse.stores import publish_snapshot


@job
def phone_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine accounts excluded from the dimensions by phone validation, with the reason."""
    accounts = union_all(
        read_table(spark, source_dir, table_name).select(
            lit(table_name).alias("source_table"),
            "id",
            "telephone_number",
            to_date("updated_at").alias("updated_date"),
        )
        for table_name in ("users", "admins")
    )
    validated = accounts.withColumn("reason", phone_error_reason("telephone_number"))
    return publish_snapshot(
        validated.filter(isnotnull("reason")), "phone_rejects", output_dir
    )


@job
def fact_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List steps, complaints and news dropped from the fact tables due to an unmatched join key."""
    complaints, steps, users, admins, news = read_tables(
        spark,
        source_dir,
        "complaints",
        "complaint_processes",
        "users",
        "admins",
        "news",
    )
    users = keyed(users, "user_id", lit(True).alias("has_user"))
    admins = keyed(admins, "admin_id", lit(True).alias("has_admin"))
    user_flags = with_reporter(complaints, users, "left").select(
        "complaint_id", isnotnull("has_user").alias("has_user")
    )
    admin_flags = aggregate_by_complaint(
        small_lookup_join(steps, admins, "admin_id", "left", spread_by="id"),
        bool_or(isnotnull("has_admin")).alias("has_admin"),
    )

    dropped_steps = _select_dropped_rows(
        join_steps(steps, user_flags, admins, "left"),
        "complaint_processes",
        "complaint_process_id",
        when(isnull("has_user"), "no_complaint")
        .when(~col("has_user"), "no_user")
        .when(isnull("has_admin"), "no_admin"),
    )
    dropped_complaints = _select_dropped_rows(
        user_flags.join(admin_flags, "complaint_id", "left"),
        "complaints",
        "complaint_id",
        when(~col("has_user"), "no_user")
        .when(isnull("has_admin"), "no_steps")
        .when(~col("has_admin"), "no_admin"),
    )
    orphaned_news = small_lookup_join(
        news, admins, "admin_id", "left_anti", spread_by="id"
    )
    dropped_news = _select_dropped_rows(orphaned_news, "news", "id", lit("no_admin"))
    return union_all([dropped_steps, dropped_complaints, dropped_news])


def _select_dropped_rows(
    df: DataFrame, table_name: str, key_col: str, reason: Column
) -> DataFrame:
    return df.select(
        lit(table_name).alias("source_table"),
        col(key_col).cast("string").alias("row_id"),
        reason.alias("reason"),
    ).filter(isnotnull("reason"))


@job
def fact_dimension_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts referenced by fact rows but excluded from a dimension by phone validation."""
    complaints, steps, users, admins = read_tables(
        spark, source_dir, "complaints", "complaint_processes", "users", "admins"
    )
    rejected_id = when(phone_error_reason("telephone_number").isNotNull(), col("id"))
    facts = join_steps(
        steps,
        with_reporter(
            complaints, keyed(users, "user_id", rejected_id.alias("dim_users"))
        ),
        keyed(admins, "admin_id", rejected_id.alias("dim_admins")),
    )
    gaps = facts.unpivot(
        ["complaint_id", "created_at"],
        ["dim_users", "dim_admins"],
        "dimension",
        "account_id",
    ).filter(isnotnull("account_id"))
    return gaps.groupBy("dimension", "account_id").agg(
        count("*").alias("fact_rows"),
        count_distinct("complaint_id").alias("complaints"),
        F.max("created_at").alias("last_step_at"),
    )
