"""Intermediate transformations used to draft replies to requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from casemart.catalog import job
from casemart.defaults import CORPUS_START_DATE
from casemart.functions.text import as_markdown_quote
from casemart.functions.times import in_date_range
from casemart.replies.corpus import corpus_from_feed
from casemart.replies.drafting import (
    NOT_FOUND,
    answer_requests,
    join_requests_to_complaints,
    response_json,
)
from casemart.replies.generation import (
    NATIONAL_TEMPLATE,
    PROVINCIAL_TEMPLATE,
    with_replies,
)
from casemart.replies.models import TextModel, digest_model
from casemart.runtime import materialize
from casemart.sources.tables import read_table


@job
def recent_texts(
    spark: SparkSession, source_dir: str, first_day: date = CORPUS_START_DATE
) -> DataFrame:
    """Return the descriptions of complaints updated on or after `first_day`."""
    complaints_df = read_table(spark, source_dir, "complaints")
    recent_df = complaints_df.filter(in_date_range("updated_at", first_day))
    return recent_df.select("id", "description", "updated_at")


@job
def first_recent_texts(
    spark: SparkSession, source_dir: str, size: int = 1000
) -> DataFrame:
    """Return a deterministic subset of recent descriptions: the first `size` rows ordered by ID."""
    return recent_texts(spark, source_dir).orderBy("id").limit(size)


@job
def requested_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each request to its complaint's latest text, which is null if there is no match."""
    requests_df = read_table(spark, source_dir, "reply_requests")
    joined_df = join_requests_to_complaints(
        requests_df, _read_corpus(spark, source_dir)
    )
    return joined_df.select("request_id", "id_complaint", "complaint")


@job
def request_guards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag requests that can be sent to the model and add a not-found message to the rest."""
    return requested_texts(spark, source_dir).select(
        "request_id",
        isnotnull("complaint").alias("found"),
        when(isnull("complaint"), NOT_FOUND).alias("message"),
    )


@job
def prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render the national and provincial prompts for each complaint with a non-empty description."""
    complaints_df = read_table(spark, source_dir, "complaints").filter(
        col("description") != ""
    )
    return complaints_df.select(
        "id",
        NATIONAL_TEMPLATE.fill("description").alias("prompt"),
        PROVINCIAL_TEMPLATE.fill("description").alias("informal_prompt"),
    )


@job
def generated_texts(
    spark: SparkSession, source_dir: str, model: TextModel = digest_model
) -> DataFrame:
    """Return the model's reply to each complaint's prompt, or the error if the call failed."""
    replies_df = with_replies(prompts(spark, source_dir), model, "id")
    return materialize(replies_df.select("id", "reply", "error"))


@job
def quoted_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each complaint's description as a Markdown blockquote."""
    complaints_df = read_table(spark, source_dir, "complaints")
    return complaints_df.select(
        "id", as_markdown_quote("description").alias("markdown")
    )


@job
def json_responses(
    spark: SparkSession, source_dir: str, model: TextModel = digest_model
) -> DataFrame:
    """Build the JSON response returned to the reply form for each request."""
    requests_df = read_table(spark, source_dir, "reply_requests")
    answers_df = answer_requests(
        requests_df, _read_corpus(spark, source_dir), model, NATIONAL_TEMPLATE
    )
    return answers_df.select("request_id", response_json().alias("response"))


def _read_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    return corpus_from_feed(
        read_table(spark, source_dir, "complaint_changes"), CORPUS_START_DATE
    )
