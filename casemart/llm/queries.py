"""Queries that run each operator on a source directory and return easily comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from casemart.llm import (
    bpe,
    decontamination,
    personal_data,
    quality_classifier,
    quality_rules,
    repeats,
    shards,
    simhash,
    toxicity,
    url_filter,
)
from casemart.llm.personal_patterns import KINDS
from casemart.llm.tables import read_corpus_table
from casemart.llm.training import get_positive_documents, in_fold
from casemart.llm.url_filter import ALLOW, BLOCK, UrlRule
from casemart.runtime import new_output_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document's quality, with rules learned from four fifths of the labels."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, source_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_quality_classifier(docs, labels)
    return _select_predictions(
        quality_classifier.with_quality_score(docs, model), held_out, threshold
    )


def toxicity_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document's toxicity, with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, source_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return _select_predictions(
        toxicity.with_toxicity_score(docs, model), held_out, threshold
    )


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the PII spans in each document, and count the pattern-matched spans by kind."""
    docs = read_corpus_table(spark, source_dir, "documents")
    tagged_docs = personal_data.with_pii_spans(
        docs, personal_data.fit_tagger_on_corpus(docs)
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return tagged_docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the URL classifier."""
    pages = read_corpus_table(spark, source_dir, "pages")
    model = url_filter.fit_url_model(url_filter.build_seed_examples(pages, URL_RULES))
    classified_pages = url_filter.with_url_verdict(pages, URL_RULES, model)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "accept_chance"
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count words and repetition, and mark documents similar to those labelled good as kept."""
    docs = read_corpus_table(spark, source_dir, "documents")
    trusted_docs = get_positive_documents(
        docs, read_corpus_table(spark, source_dir, "labels"), "quality"
    )
    model = quality_rules.fit_likelihood_ratio(trusted_docs, docs)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_docs = quality_rules.with_quality_verdict(docs, model)
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, source_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items."""
    contamination = decontamination.with_contamination(
        read_corpus_table(spark, source_dir, "documents"),
        read_corpus_table(spark, source_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    docs = read_corpus_table(spark, source_dir, "documents")
    encoded = bpe.with_tokens(
        docs, bpe.load_tokenizer(ranks_file), ("packed_ids", "decoded")
    )
    return encoded.select(
        "doc_id",
        (octet_length("packed_ids") / bpe.ID.itemsize).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove substrings that occur in an earlier document, and hash the remaining bytes."""
    deduplicated = repeats.deduplicate_substrings(
        read_corpus_table(spark, source_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_shards(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
    ranks_file: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled shards of token ids, and list every stored sequence."""
    shard_dir = output_dir or new_output_path(spark, "shards")
    docs = read_corpus_table(spark, source_dir, "documents")
    layout = shards.write_shards(docs, bpe.load_tokenizer(ranks_file), shard_dir, key)
    remaining_tokens = layout.n_tokens - col("sequence") * layout.sequence_length
    return shards.read_sequences(spark, shard_dir).select(
        "slot",
        "sequence",
        "shard",
        "byte_offset",
        least(remaining_tokens, lit(layout.sequence_length)).alias("n_tokens"),
        sha2("tokens", 256).alias("tokens_sha256"),
    )
