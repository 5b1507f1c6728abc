"""Route staged files to a table and date using the naming convention `DAY/NAME_DAY.csv`."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, substring_index, when

from casemart.catalog import job
from casemart.functions.columns import ColumnOrName
from casemart.functions.times import compact_date
from casemart.sources.tables import read_table
from casemart.warehouse.layouts import DIMENSIONS, LAYOUTS, TableLayout

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def staged_path(layout: TableLayout, day: date) -> str:
    return f"{day}/{layout.name}_{day}.csv"


def parse_destination(path: ColumnOrName) -> Column:
    """Return the destination of the first layout whose name prefixes the file name, or null."""
    file_name = substring_index(path, "/", -1)
    return coalesce(
        *(when(file_name.startswith(t.name), t.destination) for t in LAYOUTS)
    )


def parse_file_date(path: ColumnOrName) -> Column:
    """Parse the yyyy-MM-dd date between the file name's last '_' and next '.'; null if invalid."""
    file_name = substring_index(path, "/", -1)
    date_str = substring_index(substring_index(file_name, "_", -1), ".", 1)
    return when(date_str.rlike(rf"\A{DATE_PATTERN}\z"), date_str.try_cast("date"))


def partition_id() -> Column:
    """Return the ID of the partition a routed dimension file overwrites; null for other files."""
    is_dimension = col("destination").isin(
        [layout.destination for layout in DIMENSIONS]
    )
    return when(is_dimension, compact_date("file_date"))


def route(df: DataFrame) -> DataFrame:
    """Add `destination` and `file_date` columns parsed from `file_path`."""
    return df.withColumns(
        {
            "destination": parse_destination("file_path"),
            "file_date": parse_file_date("file_path"),
        }
    )


@job
def staged_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each staged file with its target table, date and record count."""
    records = read_table(spark, source_dir, "staged_records")
    record_counts = records.groupBy("file_path").agg(
        count_if(~col("is_header")).alias("data_records")
    )
    return route(record_counts).select(
        "file_path",
        "destination",
        "file_date",
        partition_id().alias("partition_id"),
        "data_records",
    )
