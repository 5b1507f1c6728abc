"""File-based warehouse: `facts/<table>`, `dim_tables/<table>` and load completion markers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, to_date

from casemart.functions.times import timestamp_literal
from casemart.operators.groups import union_all
from casemart.runtime import new_output_path
from casemart.sources import files
from casemart.warehouse.layouts import LAYOUTS, TableLayout
from casemart.warehouse.stores import UPDATED_DATE, DailyTable, SnapshotTable


def with_snapshot_timestamp(facts_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Set `updated_at` to midnight on `snapshot_date` for all fact rows."""
    return facts_df.withColumn("updated_at", timestamp_literal(snapshot_date))


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, defaulting to a new path in the shared directory."""
        return cls(spark, root or new_output_path(spark, "warehouse"))

    def facts(self, layout: TableLayout) -> SnapshotTable:
        return SnapshotTable(self.spark, self._path(layout), layout.schema)

    def dimension(self, layout: TableLayout) -> DailyTable:
        return DailyTable(self.spark, self._path(layout), layout.schema)

    def load(self, layout: TableLayout, load_date: date, df: DataFrame) -> None:
        """Write already validated rows as the fact snapshot or dimension partition for `load_date`."""
        if layout.is_fact:
            self.facts(layout).replace(with_snapshot_timestamp(df, load_date))
        else:
            self.dimension(layout).replace_day(load_date, df)
        files.make_dir(self.spark, self._marker(layout, load_date))

    def load_days(
        self, layout: TableLayout, load_dates: Sequence[date], df: DataFrame
    ) -> None:
        """Overwrite the given dimension partitions with already validated rows in a single write."""
        self.dimension(layout).replace_days(df, covering=load_dates)
        for load_date in load_dates:
            files.make_dir(self.spark, self._marker(layout, load_date))

    def has_loaded(self, layout: TableLayout, load_date: date) -> bool:
        """Return whether the table's load for `load_date` completed. For facts, later dates also count."""
        candidate_dates = [load_date]
        if layout.is_fact:
            marker_dates = map(
                date.fromisoformat, files.list_names(self.spark, f"{self.root}/_loaded")
            )
            candidate_dates = [day for day in marker_dates if day >= load_date]
        return any(
            files.exists(self.spark, self._marker(layout, day))
            for day in candidate_dates
        )

    def read(
        self, layout: TableLayout, first_day: date, last_day: date = date.max
    ) -> DataFrame:
        """Read a dimension's rows for a date range, or a fact table's current snapshot."""
        if layout.is_fact:
            return self.facts(layout).read()
        return self.dimension(layout).read(first_day, last_day).drop(UPDATED_DATE)

    def inventory(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Return row counts by table and date."""
        row_dates_df = union_all(
            self.read(layout, first_day, last_day).select(
                lit(layout.destination).alias("destination"),
                to_date("updated_at").alias("stored_day"),
            )
            for layout in LAYOUTS
        )
        return row_dates_df.groupBy("destination", "stored_day").agg(
            count("*").alias("row_count")
        )

    def _path(self, layout: TableLayout) -> str:
        return f"{self.root}/{layout.dataset}/{layout.table}"

    def _marker(self, layout: TableLayout, load_date: date) -> str:
        return f"{self.root}/_loaded/{load_date}/{layout.destination}"
