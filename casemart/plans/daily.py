"""The daily job: build two fact tables and five dimension partitions, stage as CSV, then load.

Facts are a snapshot of the current source, regardless of the run date. Dimensions take the rows
last updated on the run date, so a day is best loaded just after it has ended.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date

from casemart.catalog import job
from casemart.defaults import RUN_DATE
from casemart.functions.times import date_range
from casemart.operators.groups import union_all
from casemart.plans.complaint_facts import build_complaint_facts
from casemart.plans.dimensions import build_dimension
from casemart.plans.news_facts import build_news_facts
from casemart.runtime import run_concurrently
from casemart.sources.tables import read_for_load
from casemart.staging.csv_files import StagingArea
from casemart.staging.names import staged_path
from casemart.warehouse.layouts import (
    COMPLAINT_FACTS,
    DIMENSIONS,
    LAYOUTS,
    NEWS_FACTS,
    TableLayout,
)
from casemart.warehouse.star import Warehouse
from casemart.warehouse.validation import LoadRefused, validate_rows, conform_to_schema

log = logging.getLogger(__name__)

# Including the step id lets the sort spread a skewed user's rows over several range partitions.
STAGING_SORT_KEYS = {
    COMPLAINT_FACTS: ("user_id", "complaint_process_id"),
    NEWS_FACTS: ("news_id",),
}


def load_day(
    staging: StagingArea,
    warehouse: Warehouse,
    day: date,
    layouts: Sequence[TableLayout] = LAYOUTS,
) -> None:
    """Load the files in a day's staging folder. If any file fails validation, none are loaded."""
    staged_files = [file for file in staging.files_of(day) if file.layout in layouts]
    if not staged_files:
        raise LoadRefused(f"Nothing is staged for {day} in {staging.root}")
    validated_files = run_concurrently(
        staging.spark, staging.check, staged_files
    ).values()

    def load_table(layout: TableLayout) -> None:
        for file in validated_files:
            if file.layout == layout:
                warehouse.load(layout, file.day, staging.read(layout, file))
                log.info(
                    "Loaded %s into %s: %d rows",
                    file.path,
                    layout.destination,
                    file.records,
                )

    run_concurrently(staging.spark, load_table, layouts)


@dataclass(frozen=True)
class DailyJob:
    """The daily ETL from source through staging to the warehouse. Every step is idempotent."""

    spark: SparkSession
    source_dir: str
    staging: StagingArea
    warehouse: Warehouse
    strict_phones: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        source_dir: str,
        staging_dir: str | None = None,
        warehouse_dir: str | None = None,
        strict_phones: bool = False,
    ) -> "DailyJob":
        staging = StagingArea.at(spark, staging_dir)
        warehouse = Warehouse.at(spark, warehouse_dir)
        return cls(spark, source_dir, staging, warehouse, strict_phones)

    def build(self, layout: TableLayout, day: date) -> DataFrame:
        """Build a table's rows for `day`, with the columns of its staging schema."""
        read_source = partial(read_for_load, self.spark, self.source_dir)
        if layout == COMPLAINT_FACTS:
            source_tables = ("complaints", "complaint_processes", "users", "admins")
            return build_complaint_facts(*map(read_source, source_tables))
        if layout == NEWS_FACTS:
            source_tables = ("news", "categories", "admins")
            return build_news_facts(*map(read_source, source_tables))
        return build_dimension(
            self.spark, self.source_dir, layout, day, day, self.strict_phones
        )

    def stage(self, day: date, layouts: Sequence[TableLayout] = LAYOUTS) -> None:
        """Write each table's CSV file for `day`."""

        def stage_table(layout: TableLayout) -> None:
            df = self.build(layout, day)
            sort_keys = STAGING_SORT_KEYS.get(layout)
            self.staging.write(layout, day, df.orderBy(*sort_keys) if sort_keys else df)

        run_concurrently(self.spark, stage_table, layouts)

    def run(self, day: date, layouts: Sequence[TableLayout] = LAYOUTS) -> None:
        self.stage(day, layouts)
        load_day(self.staging, self.warehouse, day, layouts)

    def run_table(self, day: date, layout: TableLayout) -> DataFrame:
        """Run the job for one table and return its warehouse rows for `day`."""
        self.run(day, [layout])
        return self.warehouse.read(layout, day, day)

    def run_unstaged(self, day: date, layouts: Sequence[TableLayout] = LAYOUTS) -> None:
        """Load the same data as `run`, skipping the cost of staging when no CSV is needed."""

        def build_and_validate(layout: TableLayout) -> DataFrame:
            df = self.build(layout, day)
            validate_rows(df, layout.staged_schema, None if layout.is_fact else day)
            return conform_to_schema(df, layout.staged_schema)

        validated_dfs = run_concurrently(self.spark, build_and_validate, layouts)
        run_concurrently(
            self.spark,
            lambda table: self.warehouse.load(table, day, validated_dfs[table]),
            layouts,
        )

    def catch_up(self, first_day: date, last_day: date) -> DataFrame:
        """Backfill the missing loads in a date range, and report on every expected load.

        Each fact load overwrites the previous one, so facts are expected only for the last day,
        which runs as usual. A dimension's earlier days are validated before that run and loaded
        in a single write.
        """
        days = date_range(first_day, last_day)
        expected_days = {
            layout: days[-1:] if layout.is_fact else days for layout in LAYOUTS
        }

        def find_missing_days(layout: TableLayout) -> list[date]:
            return [
                day
                for day in expected_days[layout]
                if not self.warehouse.has_loaded(layout, day)
            ]

        missing_days = run_concurrently(self.spark, find_missing_days, LAYOUTS)
        backfill_days = {
            layout: [day for day in missing_days[layout] if day < last_day]
            for layout in LAYOUTS
        }

        def build_and_validate(layout: TableLayout) -> DataFrame:
            days_to_load = backfill_days[layout]
            df = build_dimension(
                self.spark,
                self.source_dir,
                layout,
                days_to_load[0],
                days_to_load[-1],
                self.strict_phones,
            ).filter(to_date("updated_at").isin(days_to_load))
            validate_rows(df, layout.schema)
            return df

        validated_dfs = run_concurrently(
            self.spark, build_and_validate, filter(backfill_days.get, DIMENSIONS)
        )
        if pending_layouts := [
            layout for layout in LAYOUTS if last_day in missing_days[layout]
        ]:
            self.run(last_day, pending_layouts)
        run_concurrently(
            self.spark,
            lambda table: self.warehouse.load_days(
                table, backfill_days[table], validated_dfs[table]
            ),
            validated_dfs,
        )

        load_actions = [
            (
                layout.destination,
                day,
                "loaded" if day in missing_days[layout] else "kept",
            )
            for layout in LAYOUTS
            for day in expected_days[layout]
        ]
        join_keys = ["destination", "load_date"]
        key_schema = "destination string, load_date date"
        row_counts = self.warehouse.inventory(first_day, last_day).toDF(
            *join_keys, "row_count"
        )
        report = self.spark.createDataFrame(
            load_actions, f"{key_schema}, action string"
        ).coalesce(1)
        return report.join(row_counts, join_keys, "left").fillna({"row_count": 0})

    def report(self, day: date) -> DataFrame:
        """Summarize each destination for `day`, with row counts read from the warehouse."""

        def summarize_table(layout: TableLayout) -> DataFrame:
            partition_id = None if layout.is_fact else f"{day:%Y%m%d}"
            return self.warehouse.read(layout, day, day).agg(
                lit(layout.destination).alias("destination"),
                lit(staged_path(layout, day)).alias("staged_file"),
                lit(partition_id).cast("string").alias("partition_id"),
                count("*").alias("rows_loaded"),
                F.max("updated_at").alias("newest_update"),
            )

        return union_all(map(summarize_table, LAYOUTS))


@job
def daily_load(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
    strict_phones: bool = False,
) -> DataFrame:
    """Run the whole daily job for one date, and report the rows loaded per destination."""
    daily_job = DailyJob.at(
        spark, source_dir, staging_dir, warehouse_dir, strict_phones
    )
    daily_job.run(run_date)
    return daily_job.report(run_date)


@job
def daily_catch_up(
    spark: SparkSession,
    source_dir: str,
    first_day: date = RUN_DATE,
    last_day: date = RUN_DATE,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the missing loads in a date range, and report row counts per table and day.

    The warehouse records every completed load, including empty ones. Recovering from an outage
    therefore needs only the date range, and the files of completed days are left untouched.
    """
    return DailyJob.at(spark, source_dir, staging_dir, warehouse_dir).catch_up(
        first_day, last_day
    )


@job
def daily_load_resume(
    spark: SparkSession,
    source_dir: str,
    first_day: date = RUN_DATE,
    stop_after: int = 3,
) -> DataFrame:
    """Simulate failure recovery: load three days into a new warehouse, interrupting the second.

    The second run stops after `stop_after` of its seven loads. A new job, given only the directory
    paths, then resumes it and runs the third. The result must match that of uninterrupted runs.
    """
    second_day = first_day + timedelta(days=1)
    third_day = first_day + timedelta(days=2)
    interrupted_job = DailyJob.at(spark, source_dir)
    interrupted_job.run(first_day)
    interrupted_job.stage(second_day)
    load_day(
        interrupted_job.staging,
        interrupted_job.warehouse,
        second_day,
        LAYOUTS[:stop_after],
    )

    restarted_job = DailyJob.at(
        spark, source_dir, interrupted_job.staging.root, interrupted_job.warehouse.root
    )
    restarted_job.catch_up(first_day, second_day)
    restarted_job.run(third_day)
    return restarted_job.warehouse.inventory()
