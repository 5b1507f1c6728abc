"""File system utilities for local, HDFS and object store paths."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def read_parquet_column_names(spark: SparkSession, uri: str) -> set[str]:
    """Read a flat Parquet file's lowercased column names from its footer, without a Spark job."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(uri)
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    # Each field is printed as "<repetition> <type> <name>".
    schema = footer.getFileMetaData().getSchema().toString().lower()
    return set(re.findall(r"^  \w+ \S+ (\w+)", schema, re.MULTILINE))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def make_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_dir(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def hidden_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new directory under `parent` that Spark's readers ignore, and delete it on exit."""
    temp_dir = f"{parent}/_work-{uuid4().hex}"
    make_dir(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve(spark, temp_dir)
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    if exists(spark, target):
        raise FileExistsError(target)
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
