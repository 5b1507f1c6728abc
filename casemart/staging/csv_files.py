"""Read, write and validate the CSV files in a staging directory.

Spark writes each staged file as a directory of part files. Single files with the same name, as
written by other tools, are also supported, regardless of column order.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnotnull,
    length,
    lit,
    regexp_replace,
    rpad,
    split,
    to_date,
    when,
)
from pyspark.sql.types import StructField, StructType

from casemart.operators.groups import union_all
from casemart.runtime import new_output_path, empty_dataframe, run_concurrently
from casemart.sources import files
from casemart.sources.schemas import BOOLEAN, TIMESTAMP
from casemart.staging.names import parse_file_date, route, staged_path
from casemart.staging.parsing import read_lines, read_records
from casemart.staging.records import (
    WRITTEN_VALUE_PATTERNS,
    first_fault,
    is_plainly_sound,
    cast_records,
)
from casemart.warehouse.layouts import LAYOUTS, TableLayout
from casemart.warehouse.stores import partition_values
from casemart.warehouse.validation import LoadRefused

# Quotes are escaped by doubling, no other character is special, and nothing is trimmed.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so keep part files small.
RECORDS_PER_PART = 500_000


class ValidationFailure(NamedTuple):
    """A file's validation error type (`bad_header` or `bad_record`) and details."""

    kind: str
    reason: str


@dataclass(frozen=True)
class StagedFile:
    """A file's path relative to the staging root, with the table and date parsed from its name.

    Validation sets `fault` on failure or the `records` count on success. It also determines how to
    read the file: it is splittable unless `multiline`, and needs the custom parser if `foreign`,
    because Spark's CSV reader would misread it.
    """

    path: str
    layout: TableLayout
    day: date | None
    records: int | None = None
    multiline: bool = True
    foreign: bool = False
    fault: ValidationFailure | None = None


@dataclass(frozen=True)
class StagingArea:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "StagingArea":
        """Return the staging area at `root`, defaulting to a new path in the shared directory."""
        return cls(spark, root or new_output_path(spark, "staging"))

    def write(self, layout: TableLayout, day: date, df: DataFrame) -> StagedFile:
        """Stage a table for one day in overwrite mode. Empty input writes only the header."""
        file = StagedFile(staged_path(layout, day), layout, day)
        _build_csv_writer(df, layout).mode("overwrite").csv(f"{self.root}/{file.path}")
        return file

    def write_days(self, layout: TableLayout, df: DataFrame) -> list[StagedFile]:
        """Stage a dimension's rows in a single pass, partitioned by `updated_at` date."""
        dated_df = df.withColumn("day", to_date("updated_at")).hint("rebalance", "day")
        with files.hidden_subfolder(self.spark, self.root) as temp_dir:
            _build_csv_writer(dated_df, layout, "day").partitionBy("day").csv(
                f"{temp_dir}/days"
            )

            def publish_partition(day: date) -> StagedFile:
                file = StagedFile(staged_path(layout, day), layout, day)
                source = f"{temp_dir}/days/day={day}"
                target = f"{self.root}/{file.path}"
                if files.exists(self.spark, target):
                    return self.write(
                        layout,
                        day,
                        cast_records(self._records(layout, [source]), layout),
                    )
                files.move(self.spark, source, target)
                return file

            days = map(
                date.fromisoformat,
                partition_values(self.spark, f"{temp_dir}/days", "day"),
            )
            return list(run_concurrently(self.spark, publish_partition, days).values())

    def files_of(self, day: date) -> list[StagedFile]:
        """List a day's files that map to a table, in order. Raise if any of them is undated."""
        names = files.list_names(self.spark, f"{self.root}/{day}")
        staged = self.routed([f"{day}/{name}" for name in names])
        if undated := [file.path for file in staged if file.day is None]:
            raise LoadRefused(f"No date in the name of {', '.join(undated)}")
        return staged

    def all_paths(self, prefix: str = "") -> list[str]:
        """List non-hidden files recursively. A `*.csv` directory counts as one multipart file."""
        paths = []
        for name in files.list_names(self.spark, f"{self.root}/{prefix}"):
            if not name.startswith(("_", ".")):
                path = prefix + name
                is_file = name.endswith(".csv") or files.is_file(
                    self.spark, f"{self.root}/{path}"
                )
                paths += [path] if is_file else self.all_paths(f"{path}/")
        return paths

    def routed(self, paths: Sequence[str]) -> list[StagedFile]:
        """Return a `StagedFile` for each path that maps to a table, with its date if present."""
        paths_df = self.spark.tvf.explode(split(lit("\0".join(paths)), "\0")).toDF(
            "file_path"
        )
        routed = route(paths_df).filter(isnotnull("destination")).collect()
        layouts = {layout.destination: layout for layout in LAYOUTS}
        return [
            StagedFile(f.file_path, layouts[f.destination], f.file_date) for f in routed
        ]

    def check(self, file: StagedFile) -> StagedFile:
        """Return the validated file, or raise `LoadRefused` with error counts by type."""
        if (
            file.layout.is_fact
            and (record_count := self._count_plain_lines(file)) is not None
        ):
            return replace(file, records=record_count, multiline=False)
        (checked,) = self.inspect([file])
        if checked.fault:
            raise LoadRefused(f"{file.path} {checked.fault.reason}")
        return checked

    def inspect(self, staged: Sequence[StagedFile]) -> list[StagedFile]:
        """Validate every part header and record in one table's files, in a single pass."""
        layout = staged[0].layout
        records = _with_file_date(
            read_records(self.spark, layout, self._locations(staged))
        )
        is_header = col("is_header")
        results = records.groupBy(
            "part_path",
            "is_foreign",
            when(is_header, col("names_all")).alias("names_all"),
            when(~is_header, first_fault(layout, WRITTEN_VALUE_PATTERNS)).alias(
                "fault"
            ),
        ).count()

        by_part = {part: [] for part in map(_local_path, self._parts(staged))}
        for result in results.collect():
            by_part[_local_path(result.part_path)].append(result)
        by_file = defaultdict(list)
        root = files.get_absolute_path(self.spark, self.root)
        for part, part_results in by_part.items():
            by_file[part].append(part_results)
            by_file[part.rpartition("/")[0]].append(part_results)
        return [
            _summarize_part_checks(file, by_file[f"{root}/{file.path}"])
            for file in staged
        ]

    def read(self, layout: TableLayout, *staged: StagedFile) -> DataFrame:
        """Read valid files as typed rows, adding the `file_date` parsed from each file name."""
        if not staged:
            return empty_dataframe(
                self.spark, StructType([*layout.staged_schema]).add("file_date", "date")
            )
        dfs = []
        if native_files := [file for file in staged if not file.foreign]:
            multiline = any(file.multiline for file in native_files)
            dfs.append(self._records(layout, self._locations(native_files), multiline))
        if foreign_files := [file for file in staged if file.foreign]:
            records = read_records(self.spark, layout, self._locations(foreign_files))
            dfs.append(records.filter("NOT is_header").select("fields", "part_path"))
        return cast_records(_with_file_date(union_all(dfs)), layout, "file_date")

    def _locations(self, staged: Sequence[StagedFile]) -> list[str]:
        return [f"{self.root}/{file.path}" for file in staged]

    def _parts(self, staged: Sequence[StagedFile]) -> list[str]:
        return self.spark.read.text(self._locations(staged)).inputFiles()

    def _count_plain_lines(self, file: StagedFile) -> int | None:
        """Return the record count if the file passes fast-path validation, otherwise None.

        Each part must have the standard header followed by valid single-line records. Fact files
        are the largest and contain no free text, so this avoids a shuffle for them.
        """
        lines = read_lines(self.spark, self._locations([file]))
        text, position = col("raw_text"), col("place")
        is_header = (text == ",".join(file.layout.staged_schema.names)) & (
            col("block") == 0
        )
        valid_count = count_if(is_plainly_sound(file.layout) & ~text.contains("\r"))
        is_valid = (F.min(when(is_header, position)) == F.min(position)) & (
            valid_count == F.count("*") - 1
        )
        parts = lines.withColumn("file_date", lit(file.day)).groupBy("part_path")
        counts = [
            count
            for _, count, valid in parts.agg(valid_count, is_valid).collect()
            if valid
        ]
        return sum(counts) if 0 < len(counts) == len(lines.inputFiles()) else None

    def _records(
        self, layout: TableLayout, paths: list[str], multiline: bool = True
    ) -> DataFrame:
        """Read fields by position as strings, since Spark's CSV type parsing is too lenient."""
        names = layout.staged_schema.names
        schema = ", ".join(f"{name} string" for name in [*names, "_misshapen"])
        reader = self.spark.read.schema(schema).options(
            **CSV_OPTIONS, multiLine=multiline, columnNameOfCorruptRecord="_misshapen"
        )
        return reader.csv(paths).selectExpr(
            f"CASE WHEN _misshapen IS NULL THEN array({', '.join(names)}) END AS fields",
            "_metadata.file_path AS part_path",
        )


def _local_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _with_file_date(records: DataFrame) -> DataFrame:
    file_path = regexp_replace("part_path", r"(?<=\.csv)/[^/]*$|/part-[^/]*$", "")
    return records.withColumn("file_date", parse_file_date(file_path))


def _summarize_part_checks(file: StagedFile, parts: list[list[Row]]) -> StagedFile:
    """Combine per-part validation results into a result for the whole file."""
    if not parts:
        return replace(
            file,
            fault=ValidationFailure("bad_header", "was never finished: it has no part"),
        )
    if not all(any(result.names_all for result in part) for part in parts):
        names = ", ".join(file.layout.staged_schema.names)
        return replace(
            file,
            fault=ValidationFailure("bad_header", f"needs a header that names {names}"),
        )
    results = [result for part in parts for result in part]
    counts = Counter()
    for result in results:
        counts[result.fault] += result["count"]
    valid_count = counts.pop(None) - len(parts)
    if counts:
        errors = sorted(
            f"{' of '.join(filter(None, kind))} ({n})" for kind, n in counts.items()
        )
        return replace(
            file,
            fault=ValidationFailure(
                "bad_record", f"has faulty records: {', '.join(errors)}"
            ),
        )
    return replace(
        file, records=valid_count, foreign=any(result.is_foreign for result in results)
    )


def _build_csv_writer(
    df: DataFrame, layout: TableLayout, *extra_columns: str
) -> DataFrameWriter:
    columns = (
        format_csv_field(field).alias(field.name) for field in layout.staged_schema
    )
    writer = df.select(*columns, *extra_columns).write
    return writer.options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_PART
    )


def format_csv_field(field: StructField) -> Column:
    """Format booleans as 0 or 1, and timestamps with milliseconds, or microseconds if needed."""
    value = col(field.name)
    if field.dataType == BOOLEAN:
        return value.cast("int")
    if field.dataType == TIMESTAMP:
        text = value.cast("string")
        return (
            when(~text.contains("."), concat(text, lit(".000")))
            .when(length(text) <= 23, rpad(text, 23, "0"))
            .otherwise(rpad(text, 26, "0"))
        )
    return value
