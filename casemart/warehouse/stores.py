"""Parquet tables that support full overwrite, daily partition overwrite or upsert by key.

Spark's static overwrite deletes the old files before computing the new ones, so a failed job
loses the existing data. Dynamic partition overwrite swaps directories only after every task has
finished. All writes here use it, so even tables with no natural partition key are partitioned.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import DateType, StructField, StructType

from casemart.operators.groups import latest_per_key
from casemart.runtime import new_output_path, empty_dataframe
from casemart.sources import files
from casemart.sources.schemas import INTEGER
from casemart.warehouse.validation import validate_rows, conform_to_schema

UPDATED_DATE = "updated_date"
REVISION = "revision"

# Up to this many keys are pushed down as an IN filter, so the scan can skip Parquet pages.
MAX_POINT_LOOKUP_KEYS = 500


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, covering: Iterable
) -> None:
    """Like `overwrite_partitions`, but also truncate partitions in `covering` that get no rows.

    Spark gives each output file a unique name, so an unchanged listing means no rows were written.
    """
    spark = df.sparkSession
    partition_dirs = [f"{path}/{partition_col}={value}" for value in covering]
    previous_listings = [
        files.list_names(spark, partition_dir) for partition_dir in partition_dirs
    ]
    overwrite_partitions(df, path, partition_col)
    for partition_dir, previous_files in zip(partition_dirs, previous_listings):
        if files.list_names(spark, partition_dir) == previous_files:
            df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                partition_dir
            )


def replace_partition(
    df: DataFrame, path: str, partition_col: str, value: object
) -> None:
    """Overwrite a single partition with `df`, truncating it if `df` is empty."""
    replace_partitions(
        df.withColumn(partition_col, lit(str(value))), path, partition_col, [value]
    )


def partition_values(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    prefix = f"{partition_col}="
    names = files.list_names(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    values: Iterable,
) -> DataFrame:
    """Read existing partitions by path, without listing files in other partitions."""
    partition_dirs = [f"{path}/{partition_col}={value}" for value in values]
    if not partition_dirs:
        return empty_dataframe(spark, schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*partition_dirs)
    return df.select(*schema.names)


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully overwritten on every write."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return bool(partition_values(self.spark, self.path, "snapshot"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating it if it does not exist."""
        replace_partition(
            df.select(*self.schema.names), self.path, "snapshot", "current"
        )

    def read(self) -> DataFrame:
        return read_partitions(
            self.spark, self.path, self.schema, "snapshot", ["current"]
        )


def publish_snapshot(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write `df` to the snapshot table `name` and read it back."""
    spark = df.sparkSession
    table = SnapshotTable(
        spark, f"{output_dir or new_output_path(spark, name)}/{name}", df.schema
    )
    table.replace(df)
    return table.read()


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by `updated_date`, which is derived from `updated_at`."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return bool(self.days()) or self._is_half_rewritten()

    def days(self) -> list[date]:
        """Return the dates of all partitions, including empty ones."""
        return list(
            map(
                date.fromisoformat,
                partition_values(self.spark, self.path, UPDATED_DATE),
            )
        )

    def load_day(self, day: date, df: DataFrame) -> None:
        """Validate `df` and overwrite the partition for `day`, or raise `LoadRefused`."""
        validate_rows(df, self.schema, day)
        self.replace_day(day, conform_to_schema(df, self.schema))

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite one partition with already validated rows. An empty `df` truncates it."""
        self.finish_rewrite()
        replace_partition(df.select(*self.schema.names), self.path, UPDATED_DATE, day)

    def replace_days(self, df: DataFrame, covering: Iterable[date] = ()) -> None:
        """Overwrite every partition present in the already validated `df`, in a single job.

        Existing partitions in `covering` that get no rows are truncated.
        """
        self.finish_rewrite()
        self._swap_days(df, covering)

    def rewrite_days(self, df: DataFrame) -> None:
        """Like `replace_days`, for rows derived from this table that have no other source.

        A crash during the swap could lose a partition, so the rows are written to a staging
        directory first, and a marker flags the rewrite as pending until the swap completes.
        """
        self.finish_rewrite()
        files.make_dir(self.spark, self._rewrite("idle"))
        df.select(*self.schema.names).write.parquet(
            self._rewrite("rows"), mode="overwrite"
        )
        files.move(self.spark, self._rewrite("idle"), self._rewrite("due"))
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete an interrupted `rewrite_days`, if any. Reads fail while one is pending."""
        if self._is_half_rewritten():
            self._swap_days(
                self.spark.read.schema(self.schema).parquet(self._rewrite("rows"))
            )
            files.move(self.spark, self._rewrite("due"), self._rewrite("idle"))
            empty_dataframe(self.spark, self.schema).write.parquet(
                self._rewrite("rows"), mode="overwrite"
            )

    def _rewrite(self, name: str) -> str:
        return f"{self.path}/_rewrite/{name}"

    def _is_half_rewritten(self) -> bool:
        return files.exists(self.spark, self._rewrite("due"))

    def _swap_days(self, df: DataFrame, covering: Iterable[date] = ()) -> None:
        dated_df = df.select(
            *self.schema.names, to_date("updated_at").alias(UPDATED_DATE)
        )
        # Rebalance so small partitions become one file and skewed ones are split across tasks.
        rebalanced_df = dated_df.hint("rebalance", UPDATED_DATE)
        replace_partitions(
            rebalanced_df, self.path, UPDATED_DATE, set(covering) & set(self.days())
        )

    def read(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read an inclusive date range. `start_date` is required to avoid accidental full scans."""
        if start_date is None:
            raise ValueError(f"Reading {self.path} needs a first day")
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(self.path)
        return self._read(day for day in self.days() if start_date <= day <= end_date)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions that exist for `days`. The result is empty before the first load."""
        return self._read(sorted(set(days) & set(self.days())))

    def _read(self, days: Iterable[date]) -> DataFrame:
        if self._is_half_rewritten():
            raise RuntimeError(
                f"{self.path} may lack days until its rewrite has been finished"
            )
        schema = StructType([*self.schema, StructField(UPDATED_DATE, DateType())])
        return read_partitions(self.spark, self.path, schema, UPDATED_DATE, days)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the batch size.

    Changed keys are spread across the table, so rewriting their files would mean a full rewrite.
    Instead, each upsert writes a numbered revision to its own partition, and reads keep the latest
    row per key. Every `compact_every` revisions the table is compacted into a full snapshot, from
    which reads start. The `revision` column records which upsert wrote each row. Files are sorted
    by key, so point lookups read one page per key and file instead of scanning the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    compact_every: int = 16

    def next_revision(self) -> int:
        return (
            max(map(int, partition_values(self.spark, self.path, "layer")), default=-1)
            + 1
        )

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Upsert `df`, which must be unique by key. Reusing the latest revision overwrites it."""
        expected = self.next_revision()
        if revision not in (expected - 1, expected):
            raise ValueError(f"{self.path} expects revision {expected}, not {revision}")
        df = df.select(*self.schema.names, lit(revision).cast("long").alias(REVISION))
        if revision and revision % self.compact_every == 0:
            df = latest_per_key(
                self.read(before=revision).union(df), self.keys, [REVISION]
            )
        replace_partition(
            df.sortWithinPartitions(*self.keys), self.path, "layer", revision
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just `before` a revision.

        `matching` optionally filters by key. It must have the first key column and may have others.
        """
        end = self.next_revision() if before is None else before
        layers = range(max(end - 1, 0) // self.compact_every * self.compact_every, end)
        layer_dfs = [self._read(layers[:1]), self._read(layers[1:])]
        if matching is not None and layers:
            keys_df = matching.select(
                *(key for key in self.keys if key in matching.columns)
            )
            keys_df = keys_df.distinct()
            predicate = self._is_listed(keys_df)
            layer_dfs = [
                _filter_keys(df.filter(predicate), keys_df, "left_semi")
                for df in layer_dfs
            ]
        base_df, delta_df = layer_dfs
        if len(layers) <= 1:
            return base_df
        latest_df = (
            latest_per_key(delta_df, self.keys, [REVISION])
            if len(layers) > 2
            else delta_df
        )
        return _filter_keys(base_df, delta_df.select(*self.keys), "left_anti").union(
            latest_df
        )

    def changed_by(self, revision: int) -> DataFrame:
        """Return the rows upserted in `revision`."""
        return self._read([revision]).filter(col(REVISION) == revision)

    def _read(self, layers: Iterable[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(REVISION, INTEGER)])
        return read_partitions(self.spark, self.path, schema, "layer", layers)

    def _is_listed(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate on the first key column, unless there are too many keys."""
        key_col = col(self.keys[0])
        values = [row[0] for row in keys_df.take(MAX_POINT_LOOKUP_KEYS + 1)]
        if len(values) > MAX_POINT_LOOKUP_KEYS:
            return lit(True)
        predicate = key_col.isin(set(values) - {None})
        return predicate | key_col.isNull() if None in values else predicate


def _filter_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in keys_df.columns]
    return df.join(
        keys_df.toDF(*(f"_{key}" for key in keys_df.columns)), join_condition, how
    )
