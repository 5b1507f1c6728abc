"""Jobs that publish the dashboard's tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    to_date,
    trim,
    when,
    zeroifnull,
)

from casemart.catalog import job
from casemart.defaults import RUN_DATE
from casemart.functions.columns import ColumnOrName, as_column
from casemart.functions.phones import parse_phone_number
from casemart.functions.text import empty_as_null
from casemart.functions.vocabulary import UNKNOWN, known_status, warehouse_id
from casemart.history.versions import VERSION_ORDER
from casemart.operators.groups import latest_per_key, union_all
from casemart.operators.joins import as_of_join, lookup_join, small_lookup_join
from casemart.operators.skew import find_hot_keys
from casemart.plans.backfill import backfill
from casemart.plans.complaint_facts import COUNTERS, with_reporter
from casemart.plans.daily import DailyJob
from casemart.plans.status_log import (
    STEP_ORDER,
    closed_at,
    aggregate_by_complaint,
    process_days,
    verified_at,
)
from casemart.runtime import run_concurrently
from casemart.sources.tables import keyed, read_table, read_tables
from casemart.warehouse import layouts
from casemart.warehouse.star import Warehouse
from casemart.warehouse.stores import publish_snapshot

LEADERBOARD_SIZE = 10
NO_DURATION = "no duration"


@job
def star_step_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish denormalized fact rows with account details and point-in-time complaint attributes.

    Details are null for accounts that phone number validation excludes from their dimension.
    """
    complaints, steps, users, admins = read_tables(
        spark, source_dir, "complaints", "complaint_processes", "users", "admins"
    )
    changes = read_table(spark, source_dir, "complaint_changes")

    def null_if_invalid_phone(column: Column) -> Column:
        return when(parse_phone_number("telephone_number").isNotNull(), column)

    name = null_if_invalid_phone(empty_as_null("name"))
    is_super_admin = null_if_invalid_phone(col("is_super_admin") != 0).alias(
        "is_super_admin"
    )
    reporters = with_reporter(
        complaints, keyed(users, "user_id", name.alias("user_name"))
    )
    admin_lookup = keyed(admins, "admin_id", name.alias("admin_name"), is_super_admin)
    versions = keyed(changes, "complaint_id", *VERSION_ORDER, "type", "total_likes")

    join_key = "complaint_id"
    hot_keys = find_hot_keys(
        steps.select(join_key).union(versions.select(join_key)), join_key
    )
    enriched_steps = as_of_join(
        steps,
        versions,
        join_key,
        row_order=STEP_ORDER,
        version_order=VERSION_ORDER,
        name="then",
        hot=hot_keys,
    )
    enriched_steps = lookup_join(
        enriched_steps, reporters, join_key, spread_by="id", hot=hot_keys
    )
    extract = small_lookup_join(
        enriched_steps, admin_lookup, "admin_id", spread_by="id"
    ).select(
        col("id").alias("complaint_process_id"),
        warehouse_id(join_key).alias(join_key),
        empty_as_null("status").alias("step_status"),
        col("created_at").alias("step_at"),
        "user_id",
        "user_name",
        "admin_id",
        "admin_name",
        "is_super_admin",
        empty_as_null("then.type").alias("type_then"),
        col("then.total_likes").alias("likes_then"),
    )
    return publish_snapshot(extract, "star_step_extract", output_dir)


def build_chart_data(warehouse: Warehouse, status_log: DataFrame) -> DataFrame:
    """Return both dashboard pages' data points as `page`, `chart`, `label`, `series` and `value`."""
    tables = run_concurrently(
        warehouse.spark,
        lambda layout: warehouse.read(layout, date.min),
        layouts.LAYOUTS,
    )
    pages = {
        "complaints": _build_complaint_charts(tables, status_log),
        "news": _build_news_charts(tables),
    }
    return union_all(
        points.select(lit(page).alias("page"), lit(chart).alias("chart"), "*")
        for page, charts in pages.items()
        for chart, points in charts.items()
    )


def _build_complaint_charts(
    tables: dict[layouts.TableLayout, DataFrame], status_log: DataFrame
) -> dict[str, DataFrame]:
    """Build the complaint charts, first reducing each repeated fact measure to its own grain."""
    facts = tables[layouts.COMPLAINT_FACTS]
    totals = facts.agg(*(zeroifnull(F.max(name)).alias(name) for name in COUNTERS))
    outcomes = facts.groupBy(col("user_id").alias("id")).agg(
        F.max("user_resolved_complaints").alias("resolved"),
        F.max("user_rejected_complaints").alias("rejected"),
    )
    top_reporters = outcomes.orderBy(expr("resolved + rejected").desc(), "id").limit(
        LEADERBOARD_SIZE
    )
    workload = facts.groupBy(col("admin_id").alias("id")).agg(count("*").alias("steps"))
    steps = _get_latest_records(tables[layouts.DIM_STEPS], "complaint_id", "status")
    return {
        "counters": _to_chart_points(totals, lit("all"), *COUNTERS),
        "complaints_per_day": _count_by_label(
            _get_latest_records(tables[layouts.DIM_COMPLAINTS]),
            to_date("created_at"),
            "complaints",
        ),
        "steps_by_status": _count_by_label(steps, known_status(), "steps"),
        "process_days": _count_by_label(
            _compute_durations(facts, status_log), col("days"), "complaints"
        ),
        "top_reporters": _to_account_points(
            top_reporters, tables[layouts.DIM_USERS], "resolved", "rejected"
        ),
        "steps_per_admin": _to_account_points(
            workload, tables[layouts.DIM_ADMINS], "steps"
        ),
    }


def _compute_durations(facts: DataFrame, status_log: DataFrame) -> DataFrame:
    """Return the `days` from verification to closing, as a label, for each complaint in `facts`.

    Durations come from the source status log because the fact table also stores 0 for a missing
    milestone, and the warehouse cannot distinguish complaints that share a prefixed id.
    """
    fact_step_ids = facts.select(
        col("complaint_process_id").alias("id"), lit(True).alias("shown")
    )
    complaints = aggregate_by_complaint(
        status_log.join(fact_step_ids, "id", "left"),
        verified_at(),
        closed_at(),
        F.max("shown").alias("shown"),
    )
    days_label = coalesce(process_days().cast("string"), lit(NO_DURATION))
    return complaints.filter("shown").select(days_label.alias("days"))


def _build_news_charts(
    tables: dict[layouts.TableLayout, DataFrame],
) -> dict[str, DataFrame]:
    facts = tables[layouts.NEWS_FACTS]
    summary_columns = facts.drop("admin_id", "news_id").columns
    summary = facts.groupBy(*summary_columns).agg(count("*").alias("news"))
    news = _get_latest_records(tables[layouts.DIM_NEWS], "category", "total_likes")
    categories = news.groupBy("category").agg(
        count("*").alias("news"), zeroifnull(F.sum("total_likes")).alias("likes")
    )
    authors = facts.groupBy(col("admin_id").alias("id")).agg(count("*").alias("news"))

    def build_likes_chart(column: str) -> DataFrame:
        return _to_chart_points(
            summary.withColumnRenamed(f"{column}_likes", "likes"), column, "likes"
        )

    return {
        "news_up_to": _to_chart_points(summary, "last_created_news", "news"),
        "most_liked_category": build_likes_chart("most_followed_category"),
        "least_liked_category": build_likes_chart("least_followed_category"),
        "categories": _to_chart_points(categories, "category", "news", "likes"),
        "news_per_day": _count_by_label(news, to_date("created_at"), "news"),
        "news_per_admin": _to_account_points(
            authors, tables[layouts.DIM_ADMINS], "news"
        ),
    }


def _get_latest_records(dimension: DataFrame, *columns: str) -> DataFrame:
    """Return each entity's latest row. `created_at` distinguishes complaints sharing a prefixed id."""
    df = dimension.select("id", "created_at", "updated_at", *columns)
    return latest_per_key(df, ["id", "created_at"], ["updated_at"])


def _to_chart_points(df: DataFrame, label: ColumnOrName, *series: str) -> DataFrame:
    label_column = coalesce(as_column(label).cast("string"), lit(UNKNOWN)).alias(
        "label"
    )
    wide_df = df.select(label_column, *(col(name).cast("double") for name in series))
    return wide_df.unpivot("label", list(series), "series", "value")


def _count_by_label(df: DataFrame, label: Column, series: str) -> DataFrame:
    return _to_chart_points(
        df.groupBy(label.alias("key")).agg(count("*").alias(series)), "key", series
    )


def _to_account_points(
    measures: DataFrame, accounts: DataFrame, *series: str
) -> DataFrame:
    names = latest_per_key(
        accounts.select("id", "updated_at", "name"), ["id"], ["updated_at"]
    )
    label = concat_ws(" ", concat(lit("#"), "id"), trim("name"))
    return _to_chart_points(measures.join(names, "id", "left"), label, *series)


@job
def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the chart data for the complaints and news pages.

    If any fact table is missing, first backfill the warehouse from the source as of `run_date`.
    """
    daily_job = DailyJob.at(spark, source_dir, warehouse_dir=warehouse_dir)
    if not all(daily_job.warehouse.facts(layout).exists() for layout in layouts.FACTS):
        backfill(daily_job.warehouse, source_dir)
        daily_job.run_unstaged(run_date, layouts.FACTS)
    status_log = read_table(spark, source_dir, "complaint_processes")
    return publish_snapshot(
        build_chart_data(daily_job.warehouse, status_log),
        "dashboard",
        daily_job.warehouse.root,
    )
