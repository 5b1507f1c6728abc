"""Detect benchmark passages in documents with a prefix-filtered set join in pure Spark SQL.

A window is a run of consecutive words in a benchmark item, represented as a set of shingles. A
document can contain a window only if it contains all of its shingles, so a one-shingle prefix is
enough. The shingle that is rarest in the corpus is used as the join key. Each match position gives
a candidate window location, which is bounds-checked and then compared word for word. Hashes are
used only for candidate generation.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casemart.llm.columns import (
    ascii_lower,
    extract_matches,
    row_key,
    char_run_pattern,
    text_or_empty,
    join_by_row_key,
    drop_by_row_key,
)
from casemart.operators.joins import small_lookup_join
from casemart.runtime import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
SEPARATORS = sorted(
    set(map(chr, range(128))) - set(string.ascii_letters + string.digits)
)
WORD = char_run_pattern("".join(SEPARATORS), other_than=True)

# Maximum rows in the Bloom filter table (four numbers each), regardless of benchmark size.
SIEVE_ROWS = 1 << 21


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted `item_ids` of the matched windows, and `contaminated`.

    `benchmark` has `item_id` and `text`. An item shorter than `window_words` is one window, unless
    it has no words. `n_hit` counts the words covered by a matched window. A document is
    contaminated if `n_hit` is positive and at least `min_percent` of its words. Matching is
    case-insensitive for ASCII letters only.

    Null and empty texts have no words, and long texts are searched in full. Each row is evaluated
    on its own text, even with null or duplicate ids. Duplicate items count once. An item with a
    null id contributes to `n_hit` but not to `item_ids`. An empty benchmark matches nothing.
    """
    with_word_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD)).cast("long")
    )
    with_hits = join_by_row_key(
        with_word_counts, find_hits(docs, benchmark, window_words).drop("n_words")
    )
    filled_cols = {
        "n_hit": coalesce("n_hit", lit(0)),
        "item_ids": coalesce("item_ids", array()),
    }
    return with_hits.withColumns(filled_cols).withColumn(
        "contaminated", _is_contaminated(min_percent)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `with_contamination` flags as contaminated, keeping all columns."""
    hits = find_hits(docs, benchmark, window_words)
    return drop_by_row_key(docs, hits.filter(_is_contaminated(min_percent)))


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
) -> DataFrame:
    """Return `key`, `n_words`, `n_hit` and `item_ids` for documents that contain a window."""
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = _build_window_shingles(windows, shingle_words)
    widths = sorted(row.width for row in shingles.select("width").distinct().collect())
    postings = materialize(_build_postings(docs, shingles, widths or [shingle_words]))
    prefixes = materialize(_select_rarest_shingles(shingles, postings))

    start = col("place") - col("offset")
    length = size("words")
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )
    candidate_words = F.slice("context", start - col("context_start") + 1, length)
    occurrences = small_lookup_join(
        postings, prefixes, "shingle", spread_by="key"
    ).filter(when(in_bounds, candidate_words == col("words")))
    per_document = occurrences.groupBy("key", "n_words").agg(
        collect_set(struct(start.alias("start"), (start + length).alias("end"))).alias(
            "spans"
        ),
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return materialize(
        per_document.withColumn("n_hit", _span_union_length(col("spans"))).drop("spans")
    )


def _is_contaminated(min_percent: int) -> Column:
    n_hit = col("n_hit")
    n_words = col("n_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _extract_words() -> Column:
    return extract_matches(ascii_lower(text_or_empty()), WORD)


def _explode_positions(n_words: Column, width: Column | int) -> Column:
    """Emit one row per zero-based start position of `width` words, and always at least one row."""
    return explode(sequence(lit(0), greatest(n_words - width, lit(0))))


def _shingle_hash(place: Column, width: Column, max_width: int) -> Column:
    """Hash `width` elements of `words`, starting at `place`. `xxhash64` skips the null padding."""
    words = (when(i < width, get("words", place + i)) for i in range(max_width))
    return xxhash64(*words)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows as `words`, each with its `item_ids`."""
    items = benchmark.select("item_id", _extract_words().alias("words")).filter(
        size("words") > 0
    )
    return (
        items.withColumn("start", _explode_positions(size("words"), window_words))
        .groupBy(F.slice("words", col("start") + 1, window_words).alias("words"))
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    return (
        windows.withColumn("width", least(size("words"), lit(shingle_words)))
        .withColumn("offset", _explode_positions(size("words"), col("width")))
        .withColumn(
            "shingle", _shingle_hash(col("offset"), col("width"), shingle_words)
        )
    )


def _build_postings(
    docs: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return candidate positions of benchmark shingles in documents, with their context words.

    A blocked Bloom filter of the benchmark, joined as a table, filters positions during the scan.
    It also records how far a window can extend from each position, so an item consisting of one
    common word does not cause context to be stored for all of its occurrences.
    """
    shingle = col("shingle")
    slot = pmod(shingle, lit(SIEVE_ROWS))
    bitmask = expr(
        "shiftleft(1L, int(shingle >>> 58)) | shiftleft(1L, int(shingle >>> 52 & 63))"
    )
    bloom_filter = shingles.groupBy(slot.alias("slot")).agg(
        bit_or(bitmask).alias("bits"),
        F.max("offset").alias("behind"),
        F.max(size("words") - col("offset")).alias("ahead"),
    )

    # Emit the key and words from a generator so they are computed only once per document.
    positions = (
        docs.select(
            inline(
                array(struct(row_key().alias("key"), _extract_words().alias("words")))
            )
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("place", _explode_positions(size("words"), col("width")))
        .withColumn("shingle", _shingle_hash(col("place"), col("width"), widths[-1]))
    )
    candidates = positions.join(
        broadcast(bloom_filter),
        (slot == col("slot")) & (col("bits").bitwiseAND(bitmask) == bitmask),
    )
    context_start = greatest(col("place") - col("behind"), lit(0))
    context = F.slice(
        "words", context_start + 1, col("place") + col("ahead") - context_start
    )
    return candidates.select(
        "key",
        size("words").alias("n_words"),
        "shingle",
        "place",
        context_start.alias("context_start"),
        context.alias("context"),
    )


def _select_rarest_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """For each window, return the `shingle` with the fewest postings and its `offset`.

    A window is dropped if one of its shingles has no postings in the corpus.
    """
    frequencies = materialize(postings.groupBy("shingle").count())
    with_frequencies = small_lookup_join(
        shingles, frequencies, "shingle", "left", spread_by="words"
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    rarest = with_frequencies.groupBy("words", "item_ids").agg(
        F.min(sort_key).alias("rarest")
    )
    return rarest.filter("rarest.count > 0").select(
        "words", "item_ids", "rarest.shingle", "rarest.offset"
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length covered by the spans, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        added_length = end - greatest(acc["end"], span["start"])
        return struct((acc["total"] + added_length).alias("total"), end.alias("end"))

    initial = struct(lit(0).cast("long").alias("total"), lit(0).alias("end"))
    return aggregate(sort_array(spans), initial, merge_span)["total"]
