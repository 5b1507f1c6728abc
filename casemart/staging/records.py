"""Parse, validate and cast staged CSV records.

A parsed record is stored in `fields`, a string array in which empty fields are null. The array
itself is null if the record could not be parsed. Expressions are generated from the table layouts,
as SQL strings because there are hundreds of them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructField

from casemart.functions.columns import once
from casemart.functions.text import empty_as_null
from casemart.sources.schemas import BOOLEAN, FLOAT, INTEGER, TIMESTAMP
from casemart.staging.names import DATE_PATTERN, route
from casemart.warehouse.layouts import LAYOUTS, TableLayout

# A CSV field: quoted with inner quotes doubled, or unquoted with no commas, quotes or line breaks.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'

# Accepted format per type. Spark's casts are far more lenient, allowing e.g. spaces and exponents.
VALUE_PATTERNS = {
    INTEGER: "-?[0-9]+",
    FLOAT: r"-?[0-9]+(?:\.[0-9]+)?",
    BOOLEAN: "[01]",
    TIMESTAMP: DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}",
}

# Files written by this package preserve microsecond precision when a timestamp has it.
WRITTEN_VALUE_PATTERNS = VALUE_PATTERNS | {
    TIMESTAMP: VALUE_PATTERNS[TIMESTAMP] + "(?:[0-9]{3})?"
}

# Values a regex alone can validate: integers up to 18 digits, times, and dates except leap days.
SAFE_INTEGER_PATTERN = "-?[0-9]{1,18}"
SAFE_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
SAFE_DATE_PATTERN = "[1-9][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"


def with_fields(records: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Split each record into `fields`. Unlike `from_csv`, this never repairs malformed quoting."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return empty_as_null(when(field.startswith('"'), unquoted).otherwise(field))

    tokens = regexp_extract_all(
        concat(text_col, lit(",")), lit(rf"\G({FIELD_PATTERN}),")
    )
    fields = when(
        array_join("_split", ",") == col(text_col), transform("_split", parse_field)
    )
    return (
        records.withColumn("_split", tokens).withColumn("fields", fields).drop("_split")
    )


def first_fault(layout: TableLayout, formats: dict = VALUE_PATTERNS) -> Column:
    """Return the first validation error as a struct of `reason` and `column_name`; null if valid.

    Checks run in this order: `shape`, `type`, `required`, then `day`, which rejects dimension rows
    whose `updated_at` is not on `file_date`.
    """
    schema = layout.staged_schema
    cast_exprs = _build_cast_expressions(layout)
    rules = [(f"fields IS NULL OR size(fields) <> {len(schema)}", "shape", "NULL")]
    for position, field in enumerate(schema):
        if field.dataType in formats:
            matches_format = (
                rf"fields[{position}] RLIKE r'\A{formats[field.dataType]}\z'"
            )
            is_valid = f"{matches_format} AND {cast_exprs[field.name]} IS NOT NULL"
            condition = f"fields[{position}] IS NOT NULL AND NOT ({is_valid})"
            rules.append((condition, "type", f"'{field.name}'"))
    for position, field in enumerate(schema):
        if not field.nullable:
            rules.append((f"fields[{position}] IS NULL", "required", f"'{field.name}'"))
    if not layout.is_fact:
        rules.append(
            (f"to_date({cast_exprs['updated_at']}) <> file_date", "day", "'updated_at'")
        )
    branches = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, {column} AS column_name)"
        for condition, reason, column in rules
    )
    return F.expr(f"CASE {branches} END")


def cast_records(
    records: DataFrame, layout: TableLayout, *passthrough_cols: str
) -> DataFrame:
    """Cast valid records to the layout's staged schema and append `passthrough_cols`."""
    columns = (
        f"{expr} AS {name}" for name, expr in _build_cast_expressions(layout).items()
    )
    return records.selectExpr(*columns, *passthrough_cols)


def is_routed() -> Column:
    return isnotnull("destination") & isnotnull("file_date")


def validate_records(
    records: DataFrame, layouts: Sequence[TableLayout] = LAYOUTS
) -> DataFrame:
    """Route raw records and add the `reason` and `column_name` of their first validation error.

    Both are null for valid records, headers, and records from files that cannot be routed.
    """

    def dispatch_by_destination(build_expr: Callable[[TableLayout], Column]) -> Column:
        branches = (
            when(col("destination") == t.destination, build_expr(t)) for t in layouts
        )
        return coalesce(*branches)

    # Fast path: one regex accepts nearly all records, so only the rest are parsed field by field.
    needs_validation = (
        ~col("is_header") & is_routed() & ~dispatch_by_destination(is_plainly_sound)
    )
    routed_df = route(records)
    flagged_df = routed_df.withColumn(
        "_doubtful", once(when(needs_validation, col("raw_text")))
    )
    error = when(isnotnull("_doubtful"), dispatch_by_destination(first_fault))
    validated_df = with_fields(flagged_df, "_doubtful").withColumn(
        "_fault", once(error)
    )
    return validated_df.select(*routed_df.columns, "_fault.*")


def is_plainly_sound(layout: TableLayout) -> Column:
    """Check whether a regex alone proves the record valid. `file_date` is prepended as group 1."""
    safe_patterns = VALUE_PATTERNS | {
        INTEGER: SAFE_INTEGER_PATTERN,
        TIMESTAMP: rf"(?:\1|{SAFE_DATE_PATTERN}) {SAFE_TIME_PATTERN}",
    }

    def build_field_pattern(field: StructField) -> str:
        if field.dataType not in safe_patterns:
            return FIELD_PATTERN
        pattern = (
            rf"\1 {SAFE_TIME_PATTERN}"
            if field.name == "updated_at"
            else safe_patterns[field.dataType]
        )
        return f"{pattern}|" if field.nullable else pattern

    record_pattern = ",".join(
        f"(?:{build_field_pattern(field)})" for field in layout.staged_schema
    )
    return concat_ws(",", "file_date", "raw_text").rlike(
        rf"\A([^,]*),{record_pattern}\z"
    )


def _build_cast_expressions(layout: TableLayout) -> dict[str, str]:
    return {
        field.name: f"try_cast(fields[{position}] AS {field.dataType.simpleString()})"
        for position, field in enumerate(layout.staged_schema)
    }
