"""Call the model in batches, saving each one so that a failure loses few paid calls."""

from collections.abc import Sequence
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from casemart.replies.generation import with_replies
from casemart.replies.models import TextModel
from casemart.runtime import get_shared_dir
from casemart.sources import files
from casemart.warehouse.stores import KeyedTable

CALLS_PER_BATCH = 20_000
"""Maximum number of model calls lost if the job is interrupted."""

PROMPTS_PER_TASK = 500
"""Approximate maximum number of model calls repeated when a task is retried."""


def generate_missing_drafts(
    prompts: DataFrame,
    drafts: KeyedTable,
    model: TextModel,
    reuse_by: Sequence[str],
    batch_size: int = CALLS_PER_BATCH,
    max_batches: int | None = None,
) -> None:
    """Generate and upsert a draft for each row with no reply in `drafts`, matching on `reuse_by`.

    `max_batches` limits the number of batches per run. Previously failed rows are retried last, so
    runs that always stop early still get through all the other rows.
    """
    spark = prompts.sparkSession
    existing = drafts.read(matching=prompts).select(
        *reuse_by, isnull("reply").alias("retry")
    )
    pending = prompts.join(existing, list(reuse_by), "left").filter(
        "retry IS NOT false"
    )
    rows_per_file = min(PROMPTS_PER_TASK, batch_size)

    with files.hidden_subfolder(spark, get_shared_dir(spark)) as staging_dir:
        writer = (
            pending.fillna({"retry": False})
            .hint("rebalance")
            .write.partitionBy("retry")
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_dir}/prompts"
        )
        part_files = (
            f"{partition_dir}/{name}"
            for partition_dir in (
                f"{staging_dir}/prompts/retry=false",
                f"{staging_dir}/prompts/retry=true",
            )
            for name in files.list_names(spark, partition_dir)
        )
        for batch_files in islice(
            batched(part_files, batch_size // rows_per_file), max_batches
        ):
            batch_prompts = spark.read.schema(prompts.schema).parquet(*batch_files)
            replies = with_replies(
                batch_prompts, model, drafts.keys[0], min_tasks=len(batch_files)
            )
            drafts.upsert(replies, drafts.next_revision())
