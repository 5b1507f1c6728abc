"""Read corpus tables from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from casemart.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, raising `ValueError` if a required column is missing."""
    df = spark.read.parquet(table_path(source_dir, name))
    missing = [column for column in REQUIRED_COLUMNS[name] if column not in df.columns]
    if missing:
        raise ValueError(f"The table {name} has no {', '.join(missing)}")
    return df
