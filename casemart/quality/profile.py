"""Column statistics for profiling a source before loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from casemart.catalog import job
from casemart.operators.groups import union_all
from casemart.sources.schemas import OPERATIONAL_SCHEMAS, TEXT
from casemart.sources.tables import read_table


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column, even if the table is empty.

    Each column is scanned and aggregated separately, so a task holds only one column's values.
    Columnar files are still read only once overall. Materialize `df` first if it is expensive to
    compute.
    """
    return union_all(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    is_text = field.dataType == TEXT
    empty_count = (
        "coalesce(sum(count) FILTER (WHERE value = ''), 0)" if is_text else "NULL"
    )
    max_length = "max(length(value))" if is_text else "NULL"
    value_counts = df.groupBy(col(f"`{field.name}`").alias("value")).count()
    return value_counts.selectExpr(
        f"'{field.name}' AS column_name",
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count",
        "count(value) AS distinct_count",
        f"bigint({empty_count}) AS empty_count",
        f"bigint({max_length}) AS max_length",
    )


@job
def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the six operational tables: nulls, cardinality and string lengths."""
    return union_all(
        profile_table(read_table(spark, source_dir, table_name)).select(
            lit(table_name).alias("source_table"), "*"
        )
        for table_name in OPERATIONAL_SCHEMAS
    )
