"""Text cleaning and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    trim,
    unhex,
    when,
)

from casemart.functions.columns import ColumnOrName, as_column


def ensure_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Prepend `prefix` unless the text already starts with it (case-sensitive). Preserve nulls."""
    text = as_column(text)
    return when(text.startswith(prefix), text).otherwise(concat(lit(prefix), text))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null for the warehouse, since CSV cannot distinguish the two."""
    return nullif(text, lit(""))


def folded(text: ColumnOrName) -> Column:
    """Normalise user-entered text for comparison by trimming spaces and lowercasing."""
    return lower(trim(text))


def words(text: ColumnOrName, letter_pattern: str = r"\p{L}") -> Column:
    """Tokenise text into lowercase letter sequences, in order. Return an empty array for null."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(f"{letter_pattern}+"), 0
    )


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 hash of the text for equality comparisons. Preserve nulls."""
    return unhex(sha2(text, 256))


def as_markdown_quote(text: ColumnOrName) -> Column:
    """Convert bullets to Markdown list items and quote every line. Lines end at LF, CR or CRLF."""
    markdown = replace(text, lit("•"), lit("  *"))
    return regexp_replace(markdown, r"[^\r\n]*+(?:\r\n|\r|\n)|[^\r\n]++", "> $0")
