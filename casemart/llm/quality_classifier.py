"""Score document quality with interpretable rules over full-text statistics."""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
)

from casemart.llm.columns import (
    WORD,
    let,
    extract_matches,
    char_run_pattern,
    text_or_empty,
)
from casemart.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from casemart.llm.training import sample_labelled_documents

# The punctuation of ordinary prose; the rest of ASCII punctuation counts as symbols.
PROSE_PUNCTUATION = ".,;:'\"()-?"


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
) -> RuleEnsemble:
    """Fit on a labelled sample of up to `max_documents`, collecting only their statistics."""
    sample = sample_labelled_documents(docs, labels, label_col, max_documents)
    training_data = sample.select(
        "doc_id", "label", inline(array(text_statistics(col("text"))))
    )
    table = training_data.toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in table.column_names[2:]}
    return fit_rule_ensemble(features, table["label"].to_numpy())


def with_quality_score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `score`, the probability of high quality, as a projection with no Python UDF.

    Null and empty texts are scored with all statistics at 0, and long texts are scored in full. The
    score depends only on the text, so identical texts tie regardless of ids or other columns.
    """
    return docs.withColumn(
        "score", let(text_statistics(text_or_empty()), model.probability)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of sizes and fractions between 0 and 1. Fractions are 0 for empty input."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_fraction(characters: str) -> Column:
        remaining_bytes = octet_length(
            regexp_replace(text, char_run_pattern(characters), "")
        )
        return safe_divide(octet_length(text) - remaining_bytes, octet_length(text))

    def duplicate_fraction(items: Column) -> Column:
        return safe_divide(size(items) - size(array_distinct(items)), size(items))

    def build_statistics(words: Column, lines: Column) -> Column:
        statistics = {
            "n_words": size(words),
            "word_length": safe_divide(length(array_join(words, "")), size(words)),
            "words_per_line": safe_divide(size(words), size(lines)),
            "repeated_words": duplicate_fraction(words),
            "repeated_lines": duplicate_fraction(lines),
            "capitals": char_fraction(string.ascii_uppercase),
            "digits": char_fraction(string.digits),
            "prose_marks": char_fraction(PROSE_PUNCTUATION),
            "symbols": char_fraction(
                "".join(sorted(set(string.punctuation) - set(PROSE_PUNCTUATION)))
            ),
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )

    lines = array_remove(split(text, "\n"), "")
    return let(
        extract_matches(text, WORD),
        lambda words: let(lines, partial(build_statistics, words)),
    )
