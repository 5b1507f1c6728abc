"""Generate the draft replies requested by officers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, to_json, when

from casemart.catalog import job
from casemart.defaults import CORPUS_START_DATE
from casemart.functions.text import as_markdown_quote
from casemart.operators.joins import lookup_join
from casemart.operators.skew import HotKeys, find_hot_keys
from casemart.replies.corpus import corpus_from_feed, corpus_from_warehouse
from casemart.replies.generation import (
    NATIONAL_TEMPLATE,
    PROVINCIAL_TEMPLATE,
    PromptTemplate,
)
from casemart.replies.instalments import generate_missing_drafts
from casemart.replies.models import ChatEndpoint, TextModel, digest_model, echo_model
from casemart.runtime import call_concurrently, new_output_path
from casemart.sources.schemas import TEXT, build_schema
from casemart.sources.tables import read_table
from casemart.warehouse.star import Warehouse
from casemart.warehouse.stores import KeyedTable, publish_snapshot

# Message shown in the reply form when no complaint text is available.
NOT_FOUND = "Complaint ID not found in the dataset."

DRAFTS = build_schema(
    id_complaint=TEXT, complaint=TEXT, prompt=TEXT, reply=TEXT, error=TEXT
)


def join_requests_to_complaints(
    requests: DataFrame, complaints: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Deduplicate requests and left join them to `complaints` on an exact `id_complaint` match."""
    hot = find_hot_keys(requests, "id_complaint") if hot is None else hot
    return lookup_join(
        requests.distinct(),
        complaints,
        "id_complaint",
        "left",
        spread_by="request_id",
        hot=hot,
    )


def draft_requested_replies(
    requests: DataFrame,
    corpus: DataFrame,
    model: TextModel,
    template: PromptTemplate,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one stored draft per requested complaint in the corpus, generating any missing ones.

    Drafts are stored in `drafts` under the output directory, with failures recorded in `error`. The
    model is called only for prompts without a stored reply.
    """
    spark = requests.sparkSession
    join_key = "id_complaint"
    base_dir = output_dir or new_output_path(spark, "replies")
    drafts = KeyedTable(spark, f"{base_dir}/drafts", DRAFTS, (join_key,))
    has_existing_drafts = drafts.next_revision() > 0
    requested = corpus.join(requests.select(join_key).distinct(), join_key)
    prompts = requested.select(
        join_key, "complaint", template.fill("complaint").alias("prompt")
    )
    generate_missing_drafts(prompts, drafts, model, reuse_by=(join_key, "prompt"))
    return drafts.read(matching=prompts if has_existing_drafts else None).select(
        *DRAFTS.names
    )


def answer_requests(
    requests: DataFrame,
    corpus: DataFrame,
    model: TextModel,
    template: PromptTemplate,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each distinct request with its `complaint`, `prompt`, `reply` and any model `error`."""
    drafts, hot = call_concurrently(
        requests.sparkSession,
        lambda: draft_requested_replies(requests, corpus, model, template, output_dir),
        lambda: find_hot_keys(requests, "id_complaint"),
    )
    reply = when(isnull("complaint"), NOT_FOUND).otherwise(col("reply"))
    return join_requests_to_complaints(requests, drafts, hot).withColumn("reply", reply)


def response_json() -> Column:
    """Build the JSON payload expected by the reply form, with the reply in the `hasil` field."""
    payload = struct(col("reply").alias("hasil"), "complaint")
    return to_json(payload, {"ignoreNullFields": "false"})


@job
def draft_replies(
    spark: SparkSession,
    source_dir: str,
    model: TextModel = digest_model,
    template: PromptTemplate = NATIONAL_TEMPLATE,
    first_day: date = CORPUS_START_DATE,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Draft and store a reply for every request, as text and as JSON.

    Complaint texts come from the change feed, or from the complaint dimension if `warehouse_dir` is
    given. A failed call leaves `reply` null and records the reason in the stored table's `error`
    column. A rerun into the same directory calls the model only for new, changed and failed
    prompts, so use a separate output directory for each model.
    """
    if warehouse_dir:
        corpus = corpus_from_warehouse(Warehouse(spark, warehouse_dir), first_day)
    else:
        corpus = corpus_from_feed(
            read_table(spark, source_dir, "complaint_changes"), first_day
        )
    requests = read_table(spark, source_dir, "reply_requests")
    replies = answer_requests(requests, corpus, model, template, output_dir)
    snapshot = publish_snapshot(
        replies.withColumn("response", response_json()), "replies", output_dir
    )
    return snapshot.select(
        "request_id", "id_complaint", "complaint", "prompt", "reply", "response"
    )


@job
def model_written_replies(
    spark: SparkSession,
    source_dir: str,
    endpoint_url: str,
    model_name: str,
    key_variable: str | None = None,
    first_day: date = CORPUS_START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Draft a reply for every request using a generative model served by a chat endpoint."""
    model = ChatEndpoint(endpoint_url, model_name, key_variable)
    return draft_replies(
        spark, source_dir, model, first_day=first_day, output_dir=output_dir
    )


@job
def draft_informal_replies(
    spark: SparkSession,
    source_dir: str,
    model: TextModel = echo_model,
    template: PromptTemplate = PROVINCIAL_TEMPLATE,
    first_day: date = CORPUS_START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Draft an informal reply for every request, formatted as a Markdown blockquote.

    Drafts and model errors are stored in the same way as for `draft_replies`.
    """
    corpus = corpus_from_feed(
        read_table(spark, source_dir, "complaint_changes"), first_day
    )
    requests = read_table(spark, source_dir, "reply_requests")
    return answer_requests(requests, corpus, model, template, output_dir).select(
        "request_id",
        isnotnull("complaint").alias("found"),
        "reply",
        as_markdown_quote("reply").alias("markdown"),
    )
