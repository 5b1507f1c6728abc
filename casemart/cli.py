"""The command line: `python -m casemart JOB --source-dir FOLDER [options]`.

A command's options are the parameters of its function, so the two cannot drift apart.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casemart.catalog import find_jobs
from casemart.plans.daily import load_day
from casemart.plans.database_days import load_from_database
from casemart.replies.generation import PromptTemplate
from casemart.replies.models import TextModel
from casemart.session import get_session
from casemart.sources.database import Database, extract_database
from casemart.sources.schemas import OPERATIONAL_SCHEMAS
from casemart.staging.csv_files import StagingArea
from casemart.staging.folders import load_csv_folder
from casemart.warehouse.layouts import DIMENSIONS
from casemart.warehouse.star import Warehouse
from casemart.warehouse.validation import LoadRefused

# Option parsers by type annotation. Models and templates are specified as `module:attribute`.
ARG_TYPE_CONVERTERS = {
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    time: time.fromisoformat,
    TextModel: pkgutil.resolve_name,
    PromptTemplate: pkgutil.resolve_name,
}

# Their defaults are for test runs only: omitting one would reload an old day or store mock replies.
REQUIRED_OPTIONS = ("run_date", "model")


def extract(
    spark: SparkSession,
    connection_file: str,
    landing_dir: str,
    connections: int = 8,
    tables: str = ",".join(OPERATIONAL_SCHEMAS),
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Extract operational database tables to a source directory, in full or for a date range.

    The connection file is a JSON object of Spark JDBC options, such as url, user and password,
    which keeps credentials off the command line. If only one date is given, that day is extracted.
    """
    date_bounds = (
        (first_day or last_day, last_day or first_day)
        if first_day or last_day
        else None
    )
    database = _load_database_config(connection_file, connections)
    extract_database(spark, database, landing_dir, tables.split(","), date_bounds)


def load_database_days(
    spark: SparkSession,
    connection_file: str,
    landing_dir: str,
    warehouse_dir: str,
    first_day: date,
    last_day: date | None = None,
    dimensions: str = ",".join(layout.table for layout in DIMENSIONS),
    connections: int = 8,
) -> DataFrame:
    """Load dimensions from the database, fetching only the rows changed in the date range."""
    layouts_by_table = {layout.table: layout for layout in DIMENSIONS}
    layouts = [layouts_by_table[table] for table in dimensions.split(",")]
    database = _load_database_config(connection_file, connections)
    warehouse = Warehouse(spark, warehouse_dir)
    date_bounds = (first_day, last_day or first_day)
    return load_from_database(database, landing_dir, warehouse, *date_bounds, layouts)


def _load_database_config(connection_file: str, connections: int) -> Database:
    options = json.loads(Path(connection_file).read_text())
    return Database(options.pop("url"), options, connections)


def load_staged(
    spark: SparkSession, staging_dir: str, warehouse_dir: str, day: date
) -> None:
    """Load the CSV files already staged for the given day."""
    load_day(StagingArea(spark, staging_dir), Warehouse(spark, warehouse_dir), day)


def build_parser(
    functions: Sequence[Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to the warehouse loads and jobs.

    Each function must take a SparkSession, followed by its options.
    """
    parser = argparse.ArgumentParser(prog="casemart")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    load_functions = (extract, load_database_days, load_staged, load_csv_folder)
    for function in functions or (*load_functions, *find_jobs().values()):
        command = _add_command(subparsers, function)
        if inspect.signature(function).return_annotation is DataFrame:
            command.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
    return parser


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.partition("\n")[0]
    command = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    command.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        converter = ARG_TYPE_CONVERTERS.get(parameter.annotation, str)
        if parameter.annotation is bool:
            command.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty or parameter.name in REQUIRED_OPTIONS:
            command.add_argument(flag, type=converter, required=True)
        else:
            default_label = getattr(parameter.default, "__name__", parameter.default)
            help_text = None if default_label is None else f"default: {default_label}"
            command.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    return command


def main(
    argv: Sequence[str] | None = None, functions: Sequence[Callable] | None = None
) -> None:
    options = vars(build_parser(functions).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    try:
        result = function(get_session(f"casemart {function.__name__}"), **options)
    except LoadRefused as error:
        raise SystemExit(f"Load refused: {error}") from None
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(truncate=60)
