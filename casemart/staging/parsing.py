"""Strict parsing of untrusted CSV files.

Spark's CSV reader skips the header without validating it, repairs malformed quoting, and reads
each multiline file in a single task. This module reads files as lines instead. A line continues a
record if an odd number of quotes precedes it, and records are split into fields using the strict
rules in the `records` module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    col,
    collect_list,
    concat,
    floor,
    forall,
    get,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from casemart.functions.columns import once
from casemart.operators.ordered import OrderedGroups, last_known, running_count
from casemart.operators.skew import HotKeys
from casemart.runtime import materialize
from casemart.sources import files
from casemart.staging.records import FIELD_PATTERN, with_fields
from casemart.warehouse.layouts import TableLayout

ONE_TASK_BYTES = 4 << 20

# Stops an unclosed quote from merging all later lines into one record; it is malformed either way.
MAX_LINES_PER_RECORD = 1_000_000


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line as `raw_text`; `block` and `place` give its order within `part_path`."""
    return spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS part_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS raw_text",
    )


def read_records(
    spark: SparkSession, layout: TableLayout, paths: Sequence[str]
) -> DataFrame:
    """Read all records, using the header of each `part_path` to put `fields` in layout order.

    `is_header` flags a part file's first record, and `names_all` is true if that header contains
    each expected column exactly once; extra columns are ignored. `is_foreign` flags a record that
    ends in CRLF or whose header differs from the layout's column order.
    """
    column_names = lit(layout.staged_schema.names)

    def appears_once_in_header(name: Column) -> Column:
        return size(array_remove("header", name)) == size("header") - 1

    def get_field_by_name(name: Column) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    records = _assemble_multiline_records(spark, paths).withColumn(
        "text", _strip_carriage_return()
    )
    ordered_fields = when(
        size("fields") == size("header"), transform(column_names, get_field_by_name)
    )
    return with_fields(records, "text").select(
        "part_path",
        (col("first_line") == 1).alias("is_header"),
        forall(column_names, appears_once_in_header).alias("names_all"),
        (col("raw_text").endswith("\r") | (col("header") != column_names)).alias(
            "is_foreign"
        ),
        once(ordered_fields).alias("fields"),
    )


def _strip_carriage_return() -> Column:
    return regexp_replace("raw_text", r"\r\z", "")


def _assemble_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Merge lines into records with `raw_text`, `first_line` and their file's parsed `header`."""
    lines, hot_keys = read_lines(spark, paths), None
    if sum(files.size(spark, path) for path in paths) <= ONE_TASK_BYTES:
        lines, hot_keys = lines.coalesce(1), HotKeys()
    else:
        lines = materialize(lines)

    text = col("raw_text")
    line_number = col("line")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    is_record_start = (col("odd_lines") + n_quotes) % 2 == 0
    fields = regexp_extract_all(
        concat(ltrim(_strip_carriage_return(), lit("\ufeff")), lit(",")),
        lit(rf"\G({FIELD_PATTERN}),"),
    )
    header = when(
        line_number == 1, transform(fields, lambda name: btrim(name, lit('"')))
    )
    numbered_lines = (
        OrderedGroups.of(lines, ["part_path"], ["block", "place"], hot_keys)
        .with_columns(line=running_count(), odd_lines=running_count(n_quotes % 2 == 1))
        .with_columns(
            first_line=last_known(when(is_record_start, line_number)),
            header=last_known(header),
        )
        .rows
    )
    is_blank = is_record_start & text.isin("", "\r") & (line_number > 1)
    chunk_index = floor((line_number - col("first_line")) / MAX_LINES_PER_RECORD)
    sorted_lines = sort_array(collect_list(struct(line_number, text)))["raw_text"]
    return (
        numbered_lines.filter(~is_blank)
        .groupBy("part_path", "first_line", "header", chunk_index)
        .agg(array_join(sorted_lines, "\n").alias("raw_text"))
    )
