"""Regex patterns and validators for email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterable, Iterator

from casemart.llm.span_tagger import Span

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# A match counts only if its capture group matched. Otherwise it just consumes a run in which no
# match can begin, which keeps the search linear on very long runs.
PATTERNS = (
    re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    re.compile(r"([0-9])(?:[ -]?[0-9])++"),
    re.compile(r"(\+)[0-9][ ().0-9-]+[0-9]"),
)
LONG_NUMBER = re.compile("[0-9]{13,}")


def find_pattern_spans(text: str, check_sums: bool = True) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by kind and start."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, pattern in enumerate(PATTERNS)
        if ("@" in text if kind == EMAIL else has_digit)
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[0], check_sums)
    ]


def filter_plausible_spans(text: str, tagged_spans: Iterable[Span]) -> Iterator[Span]:
    """Yield the spans plausible for their kind. Consecutive card numbers are checked separately."""
    for span in tagged_spans:
        number_spans = [
            Span(CARD, *match.span()) for match in LONG_NUMBER.finditer(text, *span[1:])
        ]
        candidates = (
            number_spans if span.kind == CARD and len(number_spans) > 1 else [span]
        )
        yield from (
            candidate for candidate in candidates if _is_plausible(text, candidate)
        )


def _is_plausible(text: str, span: Span) -> bool:
    """Return whether a span meets the minimum requirements for its kind, in any format.

    A number with grouped digits may be a mistyped card. An unseparated run of digits with an
    invalid check digit is far more often an order or tracking number.
    """
    kind = span.kind
    value = text[span.start : span.end]
    if kind == EMAIL:
        return bool(
            re.search(
                r"\w ?(@|[(\[]at[)\]]) ?\w|\w at \w+ dot \w", value, re.IGNORECASE
            )
        )
    if re.search(
        "[A-Za-z0-9]", text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    ):
        return False
    if kind == IP:
        octets = re.findall("[0-9]+", value)
        return len(octets) == 4 and all(map(_is_octet, octets))
    digits = _digits(value)
    is_grouped = digits != value.strip(" .,")
    if kind == CARD:
        return len(digits) >= 13 and (is_grouped or _passes_luhn(digits))
    return len(digits) >= 7 and (is_grouped or len(digits) <= 15)


def _is_valid(kind: int, value: str, check_sums: bool) -> bool:
    if kind == IP:
        return all(map(_is_octet, value.split(".")))
    digits = _digits(value)
    if kind == CARD:
        return 16 <= len(digits) <= 19 and (not check_sums or _passes_luhn(digits))
    return kind == EMAIL or 8 <= len(digits) <= 15


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return (len(digits), digits) <= (3, "255")


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
