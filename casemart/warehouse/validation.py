"""Data quality checks that run before a load overwrites data. Parquet enforces none of them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from casemart.functions.text import empty_as_null
from casemart.functions.times import in_date_range
from casemart.sources.schemas import TEXT


class LoadRefused(ValueError):
    """Raised when rows fail validation. The target table is left unchanged."""


def validate_rows(df: DataFrame, schema: StructType, day: date | None = None) -> None:
    """Raise on uncastable values, nulls in non-nullable columns or `updated_at` outside `day`."""
    checks = {}
    for field in schema:
        column = col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            cast_failed = column.isNotNull() & column.try_cast(field.dataType).isNull()
            checks[f"{field.name} is no {field.dataType.simpleString()}"] = cast_failed
        if not field.nullable:
            checks[f"{field.name} is null"] = column.isNull()
    if day is not None:
        updated_at = col("updated_at").try_cast("timestamp_ntz")
        checks[f"updated_at is not on {day}"] = ~in_date_range(updated_at, day, day)
    if not checks:
        return

    counts = df.agg(*map(count_if, checks.values())).first()
    violations = [
        f"{message} in {count} rows" for message, count in zip(checks, counts) if count
    ]
    if violations:
        raise LoadRefused("; ".join(violations))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, converting empty strings to null as staging does."""

    def cast_column(name, data_type):
        column = col(name).cast(data_type)
        return (empty_as_null(column) if data_type == TEXT else column).alias(name)

    return df.select(*(cast_column(field.name, field.dataType) for field in schema))
