"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions accept."""
    return col(value) if isinstance(value, str) else value


def once(column: Column) -> Column:
    """Evaluate an expensive column once per row, so Spark does not inline it into each filter."""
    return explode(array(column))
