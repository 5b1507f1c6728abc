"""Reports on reply requests. Each report deduplicates redelivered requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    substr,
    to_date,
    when,
)

from casemart.catalog import job
from casemart.defaults import CORPUS_START_DATE
from casemart.functions.text import digest, folded
from casemart.functions.times import hours_between, week_start, in_date_range
from casemart.functions.vocabulary import ID_PREFIX, known_status, warehouse_id
from casemart.history.versions import VERSION_ORDER, get_latest_versions
from casemart.operators.joins import as_of_join, lookup_join
from casemart.operators.skew import find_hot_keys
from casemart.plans.status_log import STEP_ORDER
from casemart.replies.corpus import with_warehouse_ids
from casemart.sources.tables import keyed, read_table, read_tables

REQUEST_ORDER = ("requested_at", "request_id")

# This sketch size limits the count error to 0.03% of all requests.
TRACKED_IDS = 10_000


@job
def stale_reply_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of join requests to complaint versions and flag those whose text has since changed."""
    requests, changes = read_tables(
        spark, source_dir, "reply_requests", "complaint_changes"
    )
    join_key = "id_complaint"
    # Descriptions are only compared for equality, so shuffle digests instead of the full text.
    change_feed = with_warehouse_ids(changes).withColumn(
        "digest", digest("description")
    )
    versions = keyed(change_feed, join_key, *VERSION_ORDER, "digest")
    latest_versions = keyed(
        get_latest_versions(change_feed, "digest"),
        join_key,
        struct("change_id", "digest").alias("newest"),
    )

    hot_keys = find_hot_keys(
        requests.select(join_key).union(versions.select(join_key)), join_key
    )
    matched = as_of_join(
        requests.distinct(),
        versions,
        join_key,
        row_order=REQUEST_ORDER,
        version_order=VERSION_ORDER,
        name="seen",
        hot=hot_keys,
    ).filter(isnotnull("seen"))
    return lookup_join(
        matched, latest_versions, join_key, spread_by="request_id", hot=hot_keys
    ).selectExpr(
        "request_id",
        join_key,
        "seen.change_id AS seen_change_id",
        "newest.change_id AS newest_change_id",
        "seen.digest IS DISTINCT FROM newest.digest AS is_stale",
    )


@job
def reply_request_outcomes(
    spark: SparkSession, source_dir: str, first_day: date = CORPUS_START_DATE
) -> DataFrame:
    """Count daily requests by the outcome of their complaint lookup.

    The outcome is found, no_text, too_old, blank, unknown or mistyped. A mistyped id differs from a
    known id only by case, leading or trailing spaces, or a missing prefix.
    """
    requests, changes = read_tables(
        spark, source_dir, "reply_requests", "complaint_changes"
    )
    latest_versions = get_latest_versions(
        with_warehouse_ids(changes), (col("description") != "").alias("has_text")
    )
    exact_outcome = (
        when(~in_date_range("updated_at", first_day), "too_old")
        .when(col("has_text"), "found")
        .otherwise("no_text")
    )
    known_ids = keyed(latest_versions, "id_complaint", exact_outcome.alias("exact"))
    lowercase_id = lower("id")
    id_variants = array(lowercase_id, substr(lowercase_id, lit(len(ID_PREFIX) + 1)))
    variant_lookup = (
        with_warehouse_ids(changes)
        .select(explode(id_variants).alias("form"), lit("mistyped").alias("near"))
        .distinct()
    )

    # Pre-aggregate requests before each join so that a join key has at most a few rows per day.
    counts_by_id = (
        requests.distinct()
        .groupBy("id_complaint", to_date("requested_at").alias("request_date"))
        .count()
        .join(known_ids, "id_complaint", "left")
    )
    normalized_id = when(isnull("exact"), coalesce(folded("id_complaint"), lit("")))
    counts_by_variant = counts_by_id.groupBy(
        "request_date", "exact", normalized_id.alias("form")
    ).agg(F.sum("count").alias("count"))
    outcome = coalesce(
        "exact", when(col("form") == "", "blank"), "near", lit("unknown")
    )
    daily_counts = (
        counts_by_variant.join(variant_lookup, "form", "left")
        .groupBy("request_date", outcome.alias("outcome"))
        .agg(F.sum("count").alias("requests"))
    )
    daily_total = F.sum("requests").over(Window.partitionBy("request_date"))
    return daily_counts.withColumn("share", col("requests") / daily_total)


@job
def reply_follow_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly how soon officers act after requesting a draft reply, by next status.

    Each request is matched to the first step of its complaint at or after the request time.
    `next_status` is 'none' if there is no such step. Unmatched requests with a mistyped or
    nonexistent id count as 'unknown_id' instead, since no officer could have acted on them.
    """
    requests, steps = read_tables(
        spark, source_dir, "reply_requests", "complaint_processes"
    )
    join_key = "id_complaint"
    actions = steps.filter(isnotnull("complaint_id")).select(
        warehouse_id("complaint_id").alias(join_key),
        *STEP_ORDER,
        known_status().alias("status"),
    )
    complaints, changes = read_tables(
        spark, source_dir, "complaints", "complaint_changes"
    )
    ids = complaints.select("id").union(changes.select("id"))
    known_ids = ids.select(
        warehouse_id("id").alias(join_key), lit("none").alias("if_idle")
    ).distinct()
    hot_keys = find_hot_keys(
        requests.select(join_key).union(actions.select(join_key)), join_key
    )
    with_next_step = as_of_join(
        lookup_join(
            requests.distinct(),
            known_ids,
            join_key,
            "left",
            spread_by="request_id",
            hot=hot_keys,
        ),
        actions,
        join_key,
        row_order=REQUEST_ORDER,
        version_order=STEP_ORDER,
        name="step",
        forward=True,
        hot=hot_keys,
    )
    follow_up_hours = hours_between("requested_at", "step.created_at")
    return with_next_step.groupBy(
        week_start("requested_at").alias("week_start"),
        coalesce("step.status", "if_idle", lit("unknown_id")).alias("next_status"),
    ).agg(
        count("*").alias("requests"),
        count_if(follow_up_hours <= 24).alias("within_a_day"),
        avg(follow_up_hours).alias("mean_hours"),
    )


@job
def approx_frequent_requests(
    spark: SparkSession, source_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find ids with roughly `min_share` or more of all requests, as candidates for pre-drafting.

    Uses a fixed-size frequent-items sketch instead of an exact count per id.
    """
    requests = read_table(spark, source_dir, "reply_requests")
    requests_with_id = requests.filter(col("id_complaint") != "").select(
        "request_id", "id_complaint"
    )
    top_k = int(2 / min_share)
    max_items_tracked = max(TRACKED_IDS, 4 * top_k)
    top_items = requests_with_id.distinct().selectExpr(
        f"approx_top_k(id_complaint, {top_k}, {max_items_tracked}) AS frequent",
        "count(*) AS total",
    )
    counts = top_items.select(inline("frequent"), "total")
    frequent = counts.filter(col("count") >= col("total") * min_share)
    return frequent.toDF("id_complaint", "requests", "total_requests")
