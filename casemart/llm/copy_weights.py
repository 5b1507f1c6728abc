"""Weights that make a group of duplicates count about as much as one document.

Without them, statistics of a corpus that is not yet deduplicated would be dominated by its most
duplicated text. A text's fingerprints are its smallest sentence hashes, so near-duplicates share
most of them. Counting shuffles only fingerprints, after partial aggregation in each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from casemart.functions.columns import once
from casemart.llm.columns import let, extract_matches, char_run_pattern, text_or_empty
from casemart.operators.joins import small_lookup_join
from casemart.runtime import materialize

SENTENCE = char_run_pattern(".!?\n", other_than=True)
N_FINGERPRINTS = 5

# Unrelated texts share shorter sentences by chance.
MIN_SENTENCE_BYTES = 24

# Weights are integers so that their sums do not depend on row order.
FULL_WEIGHT = 1 << 16


def with_duplicate_weight(
    texts: DataFrame, within: str, max_broadcast_rows: int = 1 << 20
) -> DataFrame:
    """Return `text`, `within` and `weight`, which is `ceil(FULL_WEIGHT / number of copies)`.

    Copies are counted among rows with the same `within` value. The estimate is the count of a
    text's second most frequent fingerprint, so one line of boilerplate does not make a duplicate.
    With fewer than four fingerprints, the most frequent one is used. Null text is treated as empty.
    Every row is kept and gets a weight.

    Only fingerprints with more than `1 / max_broadcast_rows` of all repeated occurrences are
    broadcast, so there are fewer than `max_broadcast_rows` of them. Rarer ones are looked up in a
    separate join, so the weights depend on neither this limit nor the corpus size.
    """
    fingerprinted = texts.select(
        "text",
        within,
        once(_sentence_fingerprints(text_or_empty(), within)).alias("marks"),
    )
    counts = (
        fingerprinted.select(explode("marks").alias("mark")).groupBy("mark").count()
    )
    repeated_counts = materialize(counts.filter(col("count") > 1))
    n_repeats = repeated_counts.agg(F.sum("count")).first()[0] or 0
    threshold = n_repeats // max_broadcast_rows
    frequent_counts = broadcast(repeated_counts.filter(col("count") > threshold))

    size_cols = [f"size_{i}" for i in range(N_FINGERPRINTS)]
    for i, size_col in enumerate(size_cols):
        fingerprinted = fingerprinted.withColumn("mark", get("marks", i))
        fingerprinted = fingerprinted.join(
            frequent_counts.toDF("mark", size_col), "mark", "left"
        )
    if threshold > 1:
        fingerprinted = _fill_sizes_from_rare_fingerprints(
            fingerprinted, size_cols, repeated_counts.filter(col("count") <= threshold)
        )
    sorted_sizes = sort_array(
        array(*(coalesce(size_col, lit(1)) for size_col in size_cols)), asc=False
    )
    n_copies = get(sorted_sizes, (size("marks") > 3).cast("int"))
    return fingerprinted.select(
        "text", within, ceil(FULL_WEIGHT / n_copies).alias("weight")
    )


def _fill_sizes_from_rare_fingerprints(
    fingerprinted: DataFrame, size_cols: list[str], rare_counts: DataFrame
) -> DataFrame:
    """Fill the remaining nulls in `size_cols` from `rare_counts`.

    Frequent fingerprints are excluded from the join, so it has no hot key. Texts with identical
    fingerprints share one result row, and are shuffled only if the result is too large to
    broadcast.
    """
    keyed = fingerprinted.withColumns(
        {"key": xxhash64("marks"), "origin": spark_partition_id()}
    )
    exploded = keyed.select(
        "key", *size_cols, posexplode("marks").alias("place", "mark")
    )
    unmatched = exploded.filter(get(array(*size_cols), "place").isNull()).drop(
        *size_cols
    )
    counts_by_position = (
        F.max(when(col("place") == i, col("count"))) for i in range(N_FINGERPRINTS)
    )
    lookup = (
        unmatched.join(rare_counts, "mark")
        .groupBy("key")
        .agg(array(*counts_by_position).alias("rare"))
    )
    joined = small_lookup_join(
        keyed, materialize(lookup), "key", "left", spread_by="origin"
    )
    return joined.withColumns(
        {
            size_col: coalesce(size_col, get("rare", i))
            for i, size_col in enumerate(size_cols)
        }
    )


def _sentence_fingerprints(text: Column, within: str) -> Column:
    """Return the smallest sentence hashes, or the whole text's hash if it has no long sentence."""

    def select_min_hashes(hashes: Column) -> Column:
        min_hashes = F.slice(sort_array(array_distinct(hashes)), 1, N_FINGERPRINTS)
        return when(size(hashes) > 0, min_hashes).otherwise(
            array(xxhash64(within, text))
        )

    long_sentences = F.filter(
        extract_matches(text, SENTENCE),
        lambda sentence: octet_length(sentence) >= MIN_SENTENCE_BYTES,
    )
    return let(
        transform(long_sentences, lambda sentence: xxhash64(within, sentence)),
        select_min_hashes,
    )
