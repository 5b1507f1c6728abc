"""Detect and redact PII, using regex patterns for standard formats and a tagger for the rest."""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, regexp_instr, substring

from casemart.llm.batches import map_slices
from casemart.llm.columns import text_or_empty
from casemart.llm.personal_examples import generate_labelled_examples
from casemart.llm.personal_patterns import (
    KINDS,
    find_pattern_spans,
    filter_plausible_spans,
)
from casemart.llm.span_tagger import (
    Span,
    SpanTagger,
    merge_overlapping_spans,
    train_span_tagger,
)
from casemart.llm.training import bounded_sample

EXCERPT_LENGTH = 200
TRAINING_STEPS = 400

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
ARROW_SPAN_TYPE = pa.struct(
    {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
)


def fit_tagger(
    labelled: DataFrame, max_examples: int = 20_000, steps: int = TRAINING_STEPS
) -> SpanTagger:
    """Train on at most `max_examples` short passages with `text` and `spans` (kind, start, end)."""
    passages = labelled.select(text_or_empty().alias("text"), "spans")
    examples = [
        (
            text,
            [
                Span(KINDS.index(span.kind), span.start, span.end)
                for span in spans or ()
            ],
        )
        for text, spans in bounded_sample(
            passages, passages.columns, max_examples
        ).collect()
    ]
    return train_span_tagger(examples, len(KINDS), steps)


def fit_tagger_on_corpus(
    docs: DataFrame,
    max_excerpts: int = 12_000,
    n_synthetic: int = 6000,
    steps: int = TRAINING_STEPS,
) -> SpanTagger:
    """Train without manual labels, using `generate_labelled_examples` on up to `max_excerpts`.

    A document's excerpt is taken around its first digit or at sign, or otherwise from its start.
    """
    start = greatest(regexp_instr(text_or_empty(), lit("[0123456789@]")) - 60, lit(1))
    excerpts = docs.select(
        "doc_id", substring(text_or_empty(), start, EXCERPT_LENGTH).alias("text")
    )
    texts = [
        row.text
        for row in bounded_sample(excerpts, excerpts.columns, max_excerpts).collect()
    ]
    return train_span_tagger(
        generate_labelled_examples(texts, n_synthetic), len(KINDS), steps
    )


def with_pii_spans(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add `spans`, each with `kind`, `start` and `end` in code points, and a `by_pattern` flag.

    Spans are sorted by kind and start. All pattern matches are kept, even where kinds overlap, and
    tagger spans are added only if they overlap no pattern match. Null and empty texts have no
    spans, and long texts are searched in full. Rows are processed independently, so null ids and
    duplicate ids or rows do not affect the result.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [
                (KINDS[span.kind], span.start, span.end, spans[span])
                for span in sorted(spans)
            ]
            for spans in _detect_spans(texts.to_pylist(), tagger)
        ]
        return pa.array(rows, pa.list_(ARROW_SPAN_TYPE))

    return docs.withColumn(
        "spans", map_slices(text_or_empty(), detect_batch, SPANS_SCHEMA)
    )


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace the spans that `with_pii_spans` finds in `text` with placeholders such as `[EMAIL]`.

    Overlapping spans merge into one placeholder of the longest span's kind. Null text stays null.
    """

    def redact_text(text: str, spans: dict[Span, bool]) -> str:
        parts, prev_end = [], 0
        for kind, start, end in merge_overlapping_spans(spans):
            parts += [text[prev_end:start], f"[{KINDS[kind].upper()}]"]
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        filled_texts = texts.fill_null("").to_pylist()
        redacted = list(
            map(redact_text, filled_texts, _detect_spans(filled_texts, tagger))
        )
        return pa.array(redacted, pa.string(), mask=texts.is_null())

    return docs.withColumn("text", map_slices(col("text"), redact_batch, "string"))


def _detect_spans(texts: list[str], tagger: SpanTagger) -> Iterator[dict[Span, bool]]:
    """For each text, yield a mapping from span to whether a pattern matched it."""
    for text, tagged_spans in zip(texts, tagger.find(texts)):
        spans = dict.fromkeys(find_pattern_spans(text), True)
        pattern_spans = merge_overlapping_spans(spans)
        for span in filter_plausible_spans(text, tagged_spans):
            next_index = bisect_right(
                pattern_spans, span.start, key=lambda other: other.end
            )
            if (
                next_index == len(pattern_spans)
                or pattern_spans[next_index].start >= span.end
            ):
                spans[span] = False
        yield spans
