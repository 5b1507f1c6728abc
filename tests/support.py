"""Test helpers for building source directories and comparing results."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from casemart.operators.joins import BROADCAST_LIMIT_SETTING
from casemart.operators.skew import MIN_ROWS_CONFIG_KEY
from casemart.sources.schemas import SCHEMAS

# Simulate large data: lower the hot key threshold to a few rows and disable broadcast joins.
LARGE_DATA_CONF = {
    MIN_ROWS_CONFIG_KEY: 4,
    BROADCAST_LIMIT_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

RUN_DATE_NOON = datetime(2024, 6, 20, 12)
COLUMN_DEFAULTS = {
    "created_at": RUN_DATE_NOON,
    "updated_at": RUN_DATE_NOON,
    "captured_at": RUN_DATE_NOON,
    "requested_at": RUN_DATE_NOON,
    "is_header": False,
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow source table, filling omitted required columns from `COLUMN_DEFAULTS`."""
    schema = to_arrow_schema(SCHEMAS[table_name].toNullable())
    return pa.Table.from_pylist([COLUMN_DEFAULTS | row for row in rows], schema)


def make_dataframe(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, list(rows)), SCHEMAS[table_name].toNullable()
    )


def write_source_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write every source table to `source_dir` as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def connect_duckdb(source_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `source_dir` that `sql` mentions."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query(source_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(source_dir, sql) as connection:
        return connection.sql(sql).fetchall()


@contextmanager
def run_ahead(request, check: Callable) -> Iterator[dict[str, Future]]:
    """Run `check` in a thread pool with the parameters of each selected test in the module.

    A single job on small tables leaves most cores idle. Each test waits on the future keyed by its name.
    """
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
    finally:
        pool.shutdown(cancel_futures=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    def get_sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=lambda row: (get_sort_key(row), repr(row)))


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


SQL_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` on the same tables."""
    with connect_duckdb(source_dir, sql) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, SQL_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(result_df.collect(), expected.fetchall())


def list_data_files(directory: Path | str) -> set[str]:
    """List the data files under `directory` recursively. Spark gives every written file a new name."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    return df.where("raise_error('lost ' || monotonically_increasing_id()) IS NULL")


def find_reference_components(edges) -> dict:
    """Map each node in `edges` to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def record_model_calls(model, log_dir: Path):
    """Return a model wrapper that logs each prompt to `log_dir`, and a function to read the prompts."""
    log_dir.mkdir()

    def record_and_call(prompt: str) -> str:
        (log_dir / uuid.uuid4().hex).write_bytes(prompt.encode())
        return model(prompt)

    return record_and_call, lambda: sorted(
        path.read_bytes().decode() for path in log_dir.iterdir()
    )
