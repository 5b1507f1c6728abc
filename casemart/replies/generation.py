"""Prompt templates and the model inference UDF, the only Python code that runs per reply."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, pandas_udf

from casemart.functions.columns import ColumnOrName
from casemart.replies.models import TextModel

TASKS_CONFIG_KEY = "spark.casemart.model.tasks"
"""Session config for the minimum number of inference tasks. Defaults to one per core."""

CALLS_PER_TASK_CONFIG_KEY = "spark.casemart.model.callsPerTask"
"""Session config for the number of concurrent model calls per task. Increase it for remote models."""


@dataclass(frozen=True)
class PromptTemplate:
    """The prompt lines placed before (`role`) and after (`question`) the complaint text."""

    role: str
    question: str

    def fill(self, complaint: ColumnOrName) -> Column:
        """Build the prompt around the full, unmodified text. Returns null if the text is null."""
        return concat(lit(f"{self.role}\n"), complaint, lit(f"\n{self.question}"))


NATIONAL_TEMPLATE = PromptTemplate(
    "You handle public complaints nationwide.", "How would you answer the reporter?"
)
PROVINCIAL_TEMPLATE = PromptTemplate(
    "You handle public complaints for one province.",
    "Suggest an informal answer, not a letter.",
)


def with_replies(
    prompts: DataFrame, model: TextModel, partition_col: str, min_tasks: int = 1
) -> DataFrame:
    """Call the model on each row's `prompt` and add its `reply`, or the `error` if the call fails.

    Every action on the result calls the model again, so materialize it before use.
    """
    spark = prompts.sparkSession
    num_tasks = int(
        spark.conf.get(TASKS_CONFIG_KEY, str(spark.sparkContext.defaultParallelism))
    )
    calls_per_task = int(spark.conf.get(CALLS_PER_TASK_CONFIG_KEY, "1"))

    def try_call_model(prompt: str) -> tuple[str | None, str | None]:
        try:
            reply = model(prompt)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"
        return (
            (reply, None)
            if isinstance(reply, str)
            else (None, "The model returned no text")
        )

    @pandas_udf("reply string, error string")
    def generate_replies(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                yield pd.DataFrame(
                    list(map_fn(try_call_model, batch)), columns=["reply", "error"]
                )

    # Set the partition count explicitly: Spark sizes tasks by bytes, which understates model cost.
    repartitioned = prompts.repartition(max(num_tasks, min_tasks), partition_col)
    replies = repartitioned.withColumn(
        "_answer", generate_replies.asNondeterministic()("prompt")
    )
    return replies.select(*prompts.columns, "_answer.*")
