"""The corpus of complaint texts used to draft replies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from casemart.catalog import job
from casemart.defaults import CORPUS_START_DATE
from casemart.functions.text import empty_as_null
from casemart.functions.times import in_date_range
from casemart.functions.vocabulary import warehouse_id
from casemart.history.daily import (
    ComplaintHistory,
    build_history_rows,
    get_latest_daily_versions,
)
from casemart.history.versions import VERSION_ORDER, get_latest_versions
from casemart.operators.groups import latest_per_key
from casemart.sources.tables import keyed, read_table
from casemart.warehouse.layouts import DIM_COMPLAINTS
from casemart.warehouse.star import Warehouse


def with_warehouse_ids(changes: DataFrame) -> DataFrame:
    """Map feed ids to the prefixed ids that officers use. Colliding ids count as one complaint."""
    return changes.withColumn("id", warehouse_id("id"))


def corpus_from_feed(changes: DataFrame, first_day: date) -> DataFrame:
    """Return each `id_complaint` updated since `first_day`, with its latest text as `complaint`.

    Complaints whose latest text is null or empty are excluded.
    """
    recent = with_warehouse_ids(changes.filter(in_date_range("updated_at", first_day)))
    return _select_non_empty_texts(get_latest_versions(recent, "description"))


def corpus_from_warehouse(warehouse: Warehouse, first_day: date) -> DataFrame:
    """Build the corpus like `corpus_from_feed`, but from the dimension loaded by the daily job."""
    recent = warehouse.read(DIM_COMPLAINTS, first_day).select(
        "id", "updated_at", "description"
    )
    return _select_non_empty_texts(
        latest_per_key(recent, ["id"], ["updated_at", "description"])
    )


def _select_non_empty_texts(latest_versions: DataFrame) -> DataFrame:
    texts = keyed(
        latest_versions, "id_complaint", empty_as_null("description").alias("complaint")
    )
    return texts.filter(isnotnull("complaint"))


@job
def reply_corpus_scan(
    spark: SparkSession,
    source_dir: str,
    first_day: date = CORPUS_START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the daily complaint texts from the history table, starting at `first_day`.

    Earlier partitions are not read. If the history does not exist, it is first built from the feed.
    """
    history = ComplaintHistory(spark, output_dir)
    if not history.table.days():
        history.rebuild(read_table(spark, source_dir, "complaint_changes"))
    return history.read(first_day).select(
        "change_id", "id", "description", "updated_date"
    )


@job
def reply_corpus_preview(
    spark: SparkSession,
    source_dir: str,
    first_day: date = CORPUS_START_DATE,
    size: int = 1000,
) -> DataFrame:
    """Return the first `size` corpus texts by id, as a deterministic sample for testing prompts."""
    changes = read_table(spark, source_dir, "complaint_changes")
    versions = build_history_rows(
        changes.filter(in_date_range("updated_at", first_day))
    )
    sort_cols = ("id", *VERSION_ORDER)
    sample = get_latest_daily_versions(versions).orderBy(*sort_cols).limit(size)
    collected = sample.agg(
        sort_array(collect_list(struct(*sort_cols, "description"))).alias("rows")
    )
    return collected.select(posexplode("rows").alias("position", "row")).selectExpr(
        "position + 1L AS row_no", "row.id", "row.updated_at", "row.description"
    )
