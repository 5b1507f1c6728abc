"""Shared scratch directories, materialized intermediate results and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from casemart.sources import files

MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemart-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit location."""
    return f"{get_shared_dir(spark)}/casemart/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for intermediate results that is deleted when the application exits."""
    scratch_dir = new_output_path(spark, "scratch")
    files.make_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit. Intended for large, short-lived results."""
    spark = rows.sparkSession
    with files.hidden_subfolder(spark, get_shared_dir(spark)) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> dict:
    """Run one Spark action per item concurrently, so that small tables do not wait for large ones.

    Returns the results keyed by item. If any fail, the first error is raised after all finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap once per item, so that each thread has its own copy of the job properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def call_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Call zero-argument functions via `run_concurrently` and return their results in order."""
    return list(run_concurrently(spark, lambda func: func(), funcs).values())
