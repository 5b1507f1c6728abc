"""Generate labelled PII examples from an unlabelled corpus.

Regex patterns label the PII in corpus excerpts. Synthetic values are then inserted between words,
including formats that the patterns miss and similar-looking non-PII values as hard negatives.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from casemart.llm.personal_patterns import CARD, EMAIL, IP, PHONE, find_pattern_spans
from casemart.llm.span_tagger import LabelledText, Span, merge_overlapping_spans

# Templates by PII kind, with negative examples under None. Placeholders: 9 is a digit, N a number
# up to 255, W a word, T a top-level domain and H a long hexadecimal number.
PII_TEMPLATES = {
    EMAIL: (
        *("W@W.T", "W.W@W.T", "W.99@W9.W.T", "W_W@W-W.T", "W @ W.T"),
        *("W[at]W.T", "W [at] W [dot] T", "W(at)W(dot)T", "W.W (at) W.T"),
    ),
    IP: ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    CARD: (
        *("9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999"),
        *("9999.9999.9999.9999", "9999 999999 99999"),
    ),
    PHONE: (
        *("+9 (999) 999-9999", "+99 999 9999999", "+99999999999", "+99-999-999-9999"),
        *("(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999"),
    ),
    None: (
        *(
            "N",
            "9999",
            "999999",
            "9.9",
            "9.9.9",
            "v9.99.9",
            "99.99",
            "$9,999.99",
            "99%",
            "(9999)",
        ),
        *(
            "9999-99-99",
            "99/99/9999",
            "99.99.9999",
            "99:99:99",
            "9999-9999",
            "N, N",
            "[N]",
            "+N",
        ),
        *(
            '"H"',
            "H",
            "@W",
            "W.T",
            "www.W.T/W",
            "at W",
            "(W)",
            "W-W",
            "W_W",
            "W!",
            "#W",
            "W | W",
        ),
    ),
}
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")


def generate_labelled_examples(
    excerpts: Sequence[str], n_synthetic: int
) -> Iterator[LabelledText]:
    """Yield pattern-labelled excerpts, followed by `n_synthetic` synthetic examples.

    Card numbers are labelled regardless of their check digit, which the tagger cannot verify.
    """
    background_texts = [""]
    for text in dict.fromkeys(excerpts):
        if re.search("[0-9@]", text):
            yield text, merge_overlapping_spans(
                find_pattern_spans(text, check_sums=False)
            )
        else:
            background_texts.append(text)

    rng = random.Random(0)
    for kind in rng.choices(
        list(PII_TEMPLATES), weights=(3, 1, 2, 3, 5), k=n_synthetic
    ):
        words = rng.choice(background_texts).split(" ")
        if len(words) < 8 or rng.random() < 0.2:
            words = [
                _generate_synthetic_value("W", rng) for _ in range(rng.randint(0, 16))
            ]
        insert_index = rng.randint(0, len(words))
        prefix = " ".join([*words[:insert_index], ""])
        value = _generate_synthetic_value(rng.choice(PII_TEMPLATES[kind]), rng)
        suffix = " ".join([rng.choice(("", "", "", ".", ",")), *words[insert_index:]])
        spans = (
            [] if kind is None else [Span(kind, len(prefix), len(prefix) + len(value))]
        )
        yield prefix + value + suffix, spans


def _generate_synthetic_value(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))),
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "H": lambda: rng.randbytes(16).hex(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
