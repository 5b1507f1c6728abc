"""Filter low-quality documents with heuristic rules and a likelihood ratio, in pure Spark SQL.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted
documents and one on the raw corpus (Xie et al., 2023). Low-quality text consists of n-grams found
in the corpus but not in the trusted documents. Only counts are shuffled; scoring is a projection.
"""

import json
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    crc32,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from casemart.functions.columns import once
from casemart.llm.columns import (
    WORD,
    let,
    extract_matches,
    char_run_pattern,
    total,
    text_or_empty,
    with_struct_fields,
)
from casemart.llm.copy_weights import FULL_WEIGHT, with_duplicate_weight

# Tokenize punctuation separately and preserve case: both help distinguish junk from prose.
LETTERS = char_run_pattern(string.whitespace + string.punctuation, other_than=True)
TOKEN = f"{LETTERS}|{char_run_pattern(string.punctuation)}"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
START_BITS = 31

# Log ratios are stored as fixed-point integers in this fraction of a nat, so their sums are exact.
LOG_RATIO_UNIT = 1e-3


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted to raw probability for each hash bucket, in `LOG_RATIO_UNIT`s."""

    log_ratios: tuple[int, ...]

    def mean(self, text: Column) -> Column:
        """Return the mean log ratio per n-gram in nats, or 0 if the text has no n-grams."""
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<long>")

        def get_log_ratio(token: Column, next_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, next_token, len(self.log_ratios))
            return lookup[unigram] + zeroifnull(lookup[bigram])

        def compute_mean(tokens: Column) -> Column:
            token_log_ratios = zip_with(
                tokens, F.slice(tokens, 2, size(tokens)), get_log_ratio
            )
            return (
                total(token_log_ratios)
                / greatest(2 * size(tokens) - 1, lit(1))
                * LOG_RATIO_UNIT
            )

        return let(_hash_tokens(extract_matches(text, TOKEN)), compute_mean)


def fit_likelihood_ratio(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 5.0,
) -> LikelihoodRatio:
    """Fit the model on all n-grams of both datasets, collecting at most `n_buckets` rows.

    Exact and near duplicates share the weight of one document. Otherwise a good text that is
    heavily duplicated but not in the trusted set would score poorly and have every copy dropped.

    The trusted multinomial is smoothed towards the raw one: `smoothing` is added to a bucket's
    trusted count and to its expected count under the raw distribution. Rare buckets therefore have
    little effect, and without trusted text every ratio is 1.
    """
    texts = raw_docs.select("text", lit(False).alias("trusted")).union(
        trusted_docs.select("text", lit(True))
    )
    buckets = _ngram_buckets(col("token"), get("tokens", col("place") + 1), n_buckets)
    weighted_counts = (
        (F.sum(when(condition, col("weight")).otherwise(0)) / FULL_WEIGHT).alias(name)
        for name, condition in (("trusted", col("trusted")), ("raw", ~col("trusted")))
    )
    counts = (
        with_duplicate_weight(texts, within="trusted")
        .select(
            "trusted",
            "weight",
            once(_hash_tokens(extract_matches(text_or_empty(), TOKEN))).alias("tokens"),
        )
        .select("*", posexplode("tokens").alias("place", "token"))
        .select("trusted", "weight", explode(array(*buckets)).alias("bucket"))
        .filter(isnotnull("bucket"))
        .groupBy("bucket")
        .agg(*weighted_counts)
        .collect()
    )
    scale = math.fsum(row.trusted for row in counts) / max(
        1, math.fsum(row.raw for row in counts)
    )
    log_ratios = [0] * n_buckets
    for row in counts:
        ratio = (row.trusted + smoothing) / (row.raw * scale + smoothing)
        log_ratios[row.bucket] = round(math.log(ratio) / LOG_RATIO_UNIT)
    return LikelihoodRatio(tuple(log_ratios))


def with_quality_verdict(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = -0.5
) -> DataFrame:
    """Add the `base_counts` fields, `base_failed`, the mean `log_ratio` and `kept` as columns.

    A text fails the base rules if it has fewer than 10 words or over 20% of them are in repeated
    windows. It is kept if it passes those rules and its ratio is at least `min_log_ratio`.
    Null and empty texts have all-zero counts and fail. Long texts are not truncated. The result
    depends only on the text, regardless of the id or of duplicate rows.
    """
    docs_with_counts = with_struct_fields(docs, base_counts(text_or_empty()))
    return docs_with_counts.withColumns(
        {
            "base_failed": _fails_base_rules(col("n_words"), col("n_repeat_words")),
            "log_ratio": model.mean(text_or_empty()),
        }
    ).withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = -0.5
) -> DataFrame:
    """Return the rows that `with_quality_verdict` marks as kept, without adding columns."""
    text = text_or_empty()
    base_failed = let(
        extract_matches(text, WORD),
        lambda words: _fails_base_rules(size(words), _count_repeated_words(words)),
    )
    return docs.filter(~base_failed & (model.mean(text) >= min_log_ratio))


def base_counts(text: Column) -> Column:
    """Return a struct of five text statistics.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines
    that contain a word and duplicate an earlier line) and `n_repeat_words` (words covered by
    five-word windows that occur more than once).
    """

    def build_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_matches(text, WORD), build_counts)


def _hash_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: crc32(token))


def _ngram_buckets(
    token: Column, next_token: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Map token hashes to unigram and bigram buckets. The last token's bigram bucket is null."""
    return token % n_buckets, (token * 40_503 + next_token) % n_buckets


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    too_repetitive = 100 * n_repeat_words.cast(
        "long"
    ) > MAX_REPEAT_PERCENT * n_words.cast("long")
    return (n_words < MIN_WORDS) | too_repetitive


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, comparing text only for windows that share a hash."""

    def hash_windows(hashes: Column) -> Column:
        """Pack each window into a long: its hash in the high bits and its start in the low bits."""

        def hash_window(window_hash: Column, start: Column) -> Column:
            for offset in range(1, REPEAT_WINDOW):
                window_hash = shiftleft(window_hash, 3).bitwiseXOR(
                    hashes[start + offset]
                )
            return shiftleft(window_hash, START_BITS).bitwiseOR(start)

        n_windows = greatest(size(hashes) - (REPEAT_WINDOW - 1), lit(0))
        return transform(F.slice(hashes, 1, n_windows), hash_window)

    def has_same_hash(left: Column, right: Column) -> Column:
        return shiftright(left.bitwiseXOR(right), START_BITS) == 0

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(2**START_BITS - 1).cast("int")
        text = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, count_new_words))

    candidates = _filter_duplicated_items(
        let(_hash_tokens(words), hash_windows), has_same_hash
    )
    repeated = _filter_duplicated_items(
        transform(candidates, decode_window), lambda a, b: a["text"] == b["text"]
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _filter_duplicated_items(
    items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort the items and keep those that match an adjacent item according to `is_equal`."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return is_equal(item, get(sorted_items, index - 1)) | is_equal(
                item, get(sorted_items, index + 1)
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_sorted)
