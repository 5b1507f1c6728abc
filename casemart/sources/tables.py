"""Readers for source tables, each stored as a file or directory named `<name>.parquet`."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructType

from casemart.functions.columns import ColumnOrName
from casemart.operators.groups import union_all
from casemart.sources import files
from casemart.sources.schemas import BOOLEAN, INTEGER, SCHEMAS, TEXT, TIMESTAMP
from casemart.warehouse.validation import LoadRefused

# The driver checks up to this many evenly spaced files per read. The executors scan the rest.
CHECKED_FILES = 64

# Sentinels for missing columns, as SQL literals. Where the type allows, they lie outside real data.
ABSENT = {
    TEXT: "'\U0010ffff'",
    INTEGER: "-9223372036854775807L",
    IntegerType(): "-2147483647",
    TIMESTAMP: "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
    BOOLEAN: "true",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; a file with mismatched types fails the read.

    Raises `LoadRefused` if a file is missing a column, which Spark would otherwise read
    as null. Every file is checked, regardless of the file count.
    """
    schema = SCHEMAS[name]
    path = table_path(source_dir, name)
    df = spark.read.schema(schema).parquet(path)
    uris = df._jdf.inputFiles()
    sample_indices = range(0, len(uris), 1 + len(uris) // CHECKED_FILES)
    _require_columns(spark, schema, (uris[index] for index in sample_indices))
    if len(uris) >= CHECKED_FILES:
        _require_columns(spark, schema, find_suspect_files(spark, path, schema))
    return df.selectExpr(*schema.names)


def read_for_load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read rows that will overwrite stored data, with the same validation as `read_table`."""
    return read_table(spark, source_dir, name)


def find_suspect_files(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[str]:
    """Find files that are missing a column or happen to contain an `ABSENT` sentinel.

    The sentinels are set as column defaults and the executors filter for them. Predicate pushdown
    skips valid files using their statistics. Spark does not use statistics for the timestamp
    columns, so those are scanned separately.
    """
    sentinel_schema = StructType()
    predicates_by_scan = {}
    for field in schema:
        sentinel = ABSENT[field.dataType]
        sentinel_schema.add(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
        )
        predicates_by_scan.setdefault(field.dataType == TIMESTAMP, []).append(
            f"{field.name} = {sentinel}"
        )
    df = spark.read.schema(sentinel_schema).parquet(path)
    scans = (
        df.filter(" OR ".join(predicates)) for predicates in predicates_by_scan.values()
    )
    suspect_paths = union_all(scan.select("_metadata.file_path") for scan in scans)
    return (row.file_path for row in suspect_paths.distinct().toLocalIterator())


def _require_columns(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> None:
    for uri in uris:
        if missing := set(schema.names) - files.read_parquet_column_names(spark, uri):
            raise LoadRefused(f"{uri} has no column {', '.join(sorted(missing))}")


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, name) for name in names]


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table from the files arriving in its directory, or from its single file."""
    path = table_path(source_dir, name)
    if files.is_file(spark, path):
        # A file stream source needs a directory or a glob, so use a glob matching only this file.
        path = table_path(source_dir, f"{{{name}}}")
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.schema(SCHEMAS[name]).parquet(path).selectExpr(*SCHEMAS[name].names)


def keyed(df: DataFrame, key: str, *columns: ColumnOrName) -> DataFrame:
    """Select `id`, aliased to the foreign key name `key`, along with `columns`."""
    return df.select(col("id").alias(key), *columns)
