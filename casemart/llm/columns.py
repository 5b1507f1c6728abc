"""Text column expressions, and helpers that add columns to a DataFrame regardless of its schema."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exp,
    lit,
    regexp_extract_all,
    spark_partition_id,
    transform,
    translate,
    xxhash64,
)

from casemart.operators.joins import small_lookup_join

# In Spark regular expressions, whitespace means the space character and ASCII codes 9 to 13.
WORD = r"\S+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that results don't depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def char_run_pattern(characters: str, *, other_than: bool = False) -> str:
    """Build a regex matching a run of these ASCII characters, negated if `other_than` is set.

    Java compiles individually listed characters to a lookup table, which is much faster than ranges.
    """
    escaped = "".join(f"\\x{ord(character):02X}" for character in characters)
    return f"[^{escaped}]+" if other_than else f"[{escaped}]+"


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than on each use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(integers: Column) -> Column:
    return aggregate(integers, lit(0).cast("long"), lambda acc, x: acc + x)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, evaluating the struct once per row."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in fields}).drop(temp_col)


def row_key() -> Column:
    """Return a join key that tolerates null or duplicate ids. Only duplicate rows share a key."""
    return F.struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` to `docs`. Its `key` column must hold unique `row_key` values."""
    added_cols = [name for name in results.columns if name != "key"]
    return _join_on_row_key(docs, results, "left", added_cols)


def drop_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` appears in the `key` column of `keys`."""
    return _join_on_row_key(docs, keys.select("key"), "left_anti", [])


def _join_on_row_key(
    docs: DataFrame, other: DataFrame, how: str, added_cols: list[str]
) -> DataFrame:
    aliases = {f"column_{idx}": name for idx, name in enumerate(docs.columns)}
    keyed = docs.select("*", row_key(), spark_partition_id()).toDF(
        *aliases, "key", "origin"
    )
    joined = small_lookup_join(keyed, other, "key", how, spread_by="origin")
    passthrough = {
        alias: name for alias, name in aliases.items() if name.lower() not in added_cols
    }
    return joined.select(*passthrough, *added_cols).toDF(
        *passthrough.values(), *added_cols
    )
