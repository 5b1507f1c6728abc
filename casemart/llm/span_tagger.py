"""Find labelled spans in texts of any length with a character-level tagger over sliding windows."""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from casemart.llm.batches import to_code_points, lengths_to_offsets, concat_ranges
from casemart.llm.lstm_crf import LstmCrf, train_lstm_crf

WINDOW = 256
MARGIN = 16
TRAINING_WINDOW = 64
WINDOWS_AT_A_TIME = 600

# Normalise the tagger's input: lowercase ASCII, map digits to "0" and map non-ASCII to 127.
SYMBOL_TABLE = np.array(
    [ord("0" if chr(c).isdigit() else chr(c).lower()) for c in range(128)], np.uint8
)


class Span(NamedTuple):
    """A half-open range of code points, [`start`, `end`), with label id `kind`."""

    kind: int
    start: int
    end: int


LabelledText = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanTagger:
    """BIO tagger: tag 0 is outside any span, and kind k uses 2k + 1 (begin) and 2k + 2 (inside)."""

    network: LstmCrf

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return sorted, non-overlapping spans for each text. A window never covers two texts."""
        stride = WINDOW - 2 * MARGIN
        lengths = np.fromiter(map(len, texts), np.int64)
        n_windows = -(-lengths // stride)
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        starts = concat_ranges(np.zeros_like(lengths), n_windows) * stride - MARGIN
        windows = sliding_window_view(
            _encode_symbols(("\n" * WINDOW).join(["", *texts, ""])), WINDOW
        )
        positions = lengths_to_offsets(lengths + WINDOW)[text_ids] + WINDOW + starts

        spans_by_text = [[] for _ in texts]
        for batch_start in range(0, len(text_ids), WINDOWS_AT_A_TIME):
            batch = windows[positions[batch_start : batch_start + WINDOWS_AT_A_TIME]]
            tags = self.network.decode(np.ascontiguousarray(batch.T))
            for window in np.flatnonzero(tags.any(axis=0)):
                text_id = text_ids[batch_start + window]
                offset = int(starts[batch_start + window])
                for kind, start, end in _tags_to_spans(tags[:, window]):
                    # Skip spans entirely within a margin; the adjacent window handles them.
                    if end > MARGIN and start < min(
                        WINDOW - MARGIN, len(texts[text_id]) - offset
                    ):
                        end = min(offset + end, len(texts[text_id]))
                        spans_by_text[text_id].append(
                            Span(kind, max(0, offset + start), end)
                        )
        return [merge_overlapping_spans(spans) for spans in spans_by_text]


def train_span_tagger(
    examples: Iterable[LabelledText], n_kinds: int, steps: int
) -> SpanTagger:
    """Train a tagger on one window around each span, plus one random window per text."""
    rng, symbols, tags = random.Random(0), [], []
    padding = "\n" * TRAINING_WINDOW
    for text, spans in (("", ()), *examples):
        padded = _encode_symbols(padding + text + padding)
        gold_tags = np.zeros(len(padded), np.int64)
        centres = [rng.randint(0, len(text))]
        for kind, start, end in spans:
            gold_tags[len(padding) + start : len(padding) + end] = 2 * kind + 2
            gold_tags[len(padding) + start] = 2 * kind + 1
            centres.append((start + end) // 2 + rng.randint(-MARGIN, MARGIN))
        for centre in centres:
            window = slice(
                centre + TRAINING_WINDOW // 2, centre + 3 * TRAINING_WINDOW // 2
            )
            symbols.append(padded[window])
            tags.append(gold_tags[window])
    training_data = np.column_stack(symbols), np.column_stack(tags)
    return SpanTagger(
        train_lstm_crf(*training_data, len(SYMBOL_TABLE), 2 * n_kinds + 1, steps)
    )


def merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping spans across a text's windows, keeping the kind of the longest one."""
    merged, max_length = [], 0
    for span in sorted(spans, key=lambda span: (span.start, span.end, span.kind)):
        length = span.end - span.start
        if merged and span.start < merged[-1].end:
            kind, start, end = merged.pop()
            span = Span(
                span.kind if length > max_length else kind, start, max(end, span.end)
            )
            length = max(length, max_length)
        merged.append(span)
        max_length = length
    return merged


def _encode_symbols(text: str) -> np.ndarray:
    return SYMBOL_TABLE.take(to_code_points(text), mode="clip")


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    kinds = (tags - 1) // 2
    starts = np.flatnonzero(
        (np.diff(kinds, prepend=-1) != 0) | (tags % 2 == 1)
    ).tolist()
    spans = zip(kinds[starts].tolist(), starts, [*starts[1:], len(tags)])
    return [Span(*span) for span in spans if span[0] >= 0]
