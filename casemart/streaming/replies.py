"""Streaming job that generates replies for incoming requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.catalog import job
from casemart.defaults import CORPUS_START_DATE
from casemart.replies.corpus import corpus_from_feed
from casemart.replies.drafting import answer_requests
from casemart.replies.generation import NATIONAL_TEMPLATE, PromptTemplate
from casemart.replies.models import TextModel, digest_model
from casemart.runtime import cached
from casemart.sources.schemas import SCHEMAS, TEXT, build_schema
from casemart.sources.tables import read_table
from casemart.streaming.base import StreamJob
from casemart.streaming.logs import DeduplicatedLog
from casemart.warehouse.stores import (
    KeyedTable,
    partition_values,
    publish_snapshot,
    read_partitions,
    replace_partition,
)

CORPUS_SCHEMA = build_schema(id_complaint=TEXT, complaint=TEXT)
ANSWERS_SCHEMA = StructType(
    [*SCHEMAS["reply_requests"], *build_schema(complaint=TEXT, reply=TEXT, error=TEXT)]
)


class RepliesStream(StreamJob):
    """Answers each request once, using a static corpus persisted before the first run.

    Drafts are persisted per complaint before they are used in a reply, so neither another request
    for the same complaint nor a replayed batch calls the model again. Requests whose model call
    failed are not logged as answered: they remain pending and are retried in every later batch.
    """

    inputs = ("reply_requests",)

    def __init__(
        self,
        spark: SparkSession,
        corpus_df: DataFrame,
        model: TextModel,
        template: PromptTemplate = NATIONAL_TEMPLATE,
        output_dir: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self.model, self.template = model, template
        self.corpus = KeyedTable(
            spark, f"{self.output_dir}/corpus", CORPUS_SCHEMA, ("id_complaint",)
        )
        self.pending = f"{self.output_dir}/pending"
        self.answers = DeduplicatedLog(
            spark,
            f"{self.output_dir}/replies",
            ANSWERS_SCHEMA,
            key="request_id",
            time="requested_at",
        )
        if self.corpus.next_revision() == 0:
            self.corpus.upsert(corpus_df, 0)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        retry_df = self._pending([batch_id - 1] if batch_id else []).select(
            *batch_df.columns
        )
        with cached(batch_df.union(retry_df)) as incoming_df:
            requests_df = publish_snapshot(
                self.answers.unseen(incoming_df, batch_id), "in_hand", self.output_dir
            )
        corpus_df = self.corpus.read(matching=requests_df)
        answers_df = answer_requests(
            requests_df, corpus_df, self.model, self.template, self.output_dir
        )
        with cached(answers_df.select(*ANSWERS_SCHEMA.names)) as answers_df:
            self.answers.append(answers_df.filter("error IS NULL"), batch_id)
            replace_partition(
                answers_df.filter("error IS NOT NULL"), self.pending, "batch", batch_id
            )

    def result(self) -> DataFrame:
        """Return answered requests, plus pending requests with the `error` from their last attempt."""
        batch_ids = sorted(
            map(int, partition_values(self.spark, self.pending, "batch"))
        )
        return self.answers.read().union(self._pending(batch_ids[-1:]))

    def _pending(self, batch_ids: list[int]) -> DataFrame:
        return read_partitions(
            self.spark, self.pending, ANSWERS_SCHEMA, "batch", batch_ids
        )


@job
def stream_draft_replies(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model: TextModel = digest_model,
    template: PromptTemplate = NATIONAL_TEMPLATE,
    first_day: date = CORPUS_START_DATE,
    replay: bool = False,
) -> DataFrame:
    """Answer each incoming reply request exactly once."""
    corpus_df = corpus_from_feed(
        read_table(spark, source_dir, "complaint_changes"), first_day
    )
    stream = RepliesStream(spark, corpus_df, model, template, output_dir)
    answers_df = stream.run(source_dir, every, replay)
    return answers_df.select("request_id", "id_complaint", "complaint", "reply")
