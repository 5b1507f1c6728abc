"""Export complaints as daily CSV files, for tools that cannot read the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from casemart.catalog import job
from casemart.sources.tables import read_table
from casemart.staging.csv_files import StagingArea
from casemart.warehouse.layouts import DIM_COMPLAINTS


@job
def csv_stage_round_trip(
    spark: SparkSession, source_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Export all complaints as one staged file per day, then read the files back.

    Empty strings become null. Everything else is preserved, including quotes, line breaks and
    leading or trailing spaces.
    """
    staging = StagingArea.at(spark, staging_dir)
    staged_files = staging.write_days(
        DIM_COMPLAINTS, read_table(spark, source_dir, "complaints")
    )
    return staging.read(DIM_COMPLAINTS, *staged_files)
