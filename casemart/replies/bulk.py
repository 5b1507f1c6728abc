"""Pre-generate drafts for all open complaints. The job is slow and costly, so it is resumable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from casemart.catalog import job
from casemart.functions.vocabulary import is_deleted, is_open
from casemart.replies.generation import NATIONAL_TEMPLATE, PromptTemplate
from casemart.replies.instalments import CALLS_PER_BATCH, generate_missing_drafts
from casemart.replies.models import LengthLimitedModel, TextModel, digest_model
from casemart.runtime import new_output_path
from casemart.sources.schemas import TEXT, build_schema
from casemart.sources.tables import keyed, read_table
from casemart.warehouse.stores import KeyedTable

SCHEMA = build_schema(complaint_id=TEXT, reply=TEXT, error=TEXT)

LENGTH_LIMITED_MODEL = LengthLimitedModel(digest_model, max_characters=300)


def build_open_complaint_prompts(
    complaints: DataFrame, template: PromptTemplate
) -> DataFrame:
    eligible = complaints.filter(~is_deleted() & is_open() & (col("description") != ""))
    return keyed(eligible, "complaint_id", template.fill("description").alias("prompt"))


@job
def draft_open_replies(
    spark: SparkSession,
    source_dir: str,
    model: TextModel = digest_model,
    template: PromptTemplate = NATIONAL_TEMPLATE,
    output_dir: str | None = None,
    calls_per_instalment: int = CALLS_PER_BATCH,
    stop_after: int | None = None,
) -> DataFrame:
    """Draft a reply for each open complaint without a stored reply, retrying earlier failures.

    An interruption loses at most `calls_per_instalment` model calls. `stop_after` limits the number
    of batches per run to cap its cost. Returns the stored drafts for open complaints.
    """
    prompts = build_open_complaint_prompts(
        read_table(spark, source_dir, "complaints"), template
    )
    path = f"{output_dir or new_output_path(spark, 'replies')}/open_replies"
    table = KeyedTable(spark, path, SCHEMA, ("complaint_id",))
    generate_missing_drafts(
        prompts, table, model, table.keys, calls_per_instalment, stop_after
    )
    drafts = table.read().join(prompts, "complaint_id", "left_semi")
    return drafts.select(
        "complaint_id", "reply", isnull("reply").alias("failed"), "error"
    )


@job
def draft_open_replies_resume(
    spark: SparkSession, source_dir: str, model: TextModel = LENGTH_LIMITED_MODEL
) -> DataFrame:
    """Exercise recovery by stopping after one batch, then resuming from the stored drafts."""
    output_dir = new_output_path(spark, "replies")
    half_count = (
        build_open_complaint_prompts(
            read_table(spark, source_dir, "complaints"), NATIONAL_TEMPLATE
        ).count()
        + 1
    ) // 2
    batch_size = min(max(half_count, 1), CALLS_PER_BATCH)
    draft_open_replies(
        spark,
        source_dir,
        model,
        NATIONAL_TEMPLATE,
        output_dir,
        batch_size,
        stop_after=1,
    )
    return draft_open_replies(spark, source_dir, model, output_dir=output_dir)
