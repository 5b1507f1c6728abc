"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

COLUMNS = {
    "documents": {"doc_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string"},
}

# Output and intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "spans",
        "kept",
        "n_words",
        "n_hit",
        "token_ids",
        "fingerprint",
        "host",
        "verdict",
    ),
    *(
        "key",
        "row",
        "label",
        "words",
        "place",
        "block",
        "part",
        "origin",
        "column_0",
        "_salt",
    ),
    *("a.b", "with space", "_________"),
)


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate sentences of random words with a heavy-tailed frequency distribution."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        rank = int(rng.paretovariate(0.25)) % 3000
        word = "".join(
            random.Random(rank).choices(string.ascii_lowercase, k=3 + rank % 6)
        )
        words.append(word + "." * (i % 9 == 8))
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return null, empty and very long texts, duplicate rows and ids, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (
            5,
            "İSTANBUL Éé ß 😀 naïve\u00a0space\u2028line\x00nul ｆ１ it's <|endoftext|>",
        ),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, generate_text(7)),
        (7, generate_text(70)),
        (-8, generate_text(8)),
        (None, generate_text(8)),
        (None, generate_text(9)),
        (None, None),
        (10, generate_text(10, 30_000)),
        (11, "x" * 100_000),
        (12, "la " * 5_000),
    ]


def to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(COLUMNS[name].items())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows)).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with all conflicting columns added, each set to its own name."""
    return with_conflicting_columns(table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_other_columns_preserved(rows: list, *replaced_cols: str) -> None:
    assert len(set(rows[0].__fields__)) == len(rows[0])
    assert all(
        row[name] == name
        for row in rows
        for name in set(CONFLICTING_COLUMN_NAMES) - set(replaced_cols)
    )


def write_corpus(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def stored(source_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{source_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that `result_df` matches the DuckDB result on the columns that `sql` selects."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(
            result_df.select(*expected.columns).collect(), expected.fetchall()
        )
