"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import queries
from casemart.llm.lstm_crf import LstmCrf, viterbi_decode
from casemart.llm.personal_data import (
    fit_tagger,
    fit_tagger_on_corpus,
    redact,
    with_pii_spans,
)
from casemart.llm.personal_patterns import CARD, EMAIL, KINDS, PHONE, find_pattern_spans
from casemart.llm.span_tagger import Span, merge_overlapping_spans
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    stored,
)
from tests.support import get_data_dir


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda value: max(map(int, value.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": is_valid_card,
        r"\+[0-9][ ().0-9-]+[0-9]": lambda value: 8 <= len(extract_digits(value)) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def score_all_paths(scores, transitions):
    paths = np.array(list(product(range(len(transitions)), repeat=len(scores))))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return paths, scores[np.arange(len(scores)), paths].sum(axis=1) + transition_scores


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger_on_corpus(
        documents(spark, [(n, generate_text(n)) for n in range(50)])
    )


TEXT_FRAGMENTS = [
    *"a@.-+ _(0٣",
    "b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 555",
]


@settings(deadline=None, max_examples=500)
@given(pieces=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_linear_time_patterns_match_reference_regexes(pieces):
    assert find_pattern_spans("".join(pieces)) == find_reference_spans("".join(pieces))


def test_long_character_runs_do_not_hang_or_match():
    assert (
        find_pattern_spans(
            "a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1 +1" + " " * 10**6
        )
        == []
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 200))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 9, 200)
    tags = viterbi_decode(scores, transitions)
    for window in range(200):
        paths, path_scores = score_all_paths(scores[:, :, window], transitions)
        assert list(tags[:, window]) == list(paths[path_scores.argmax()])


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    model = LstmCrf.untrained(6, 3, np.float64)
    model.transitions[:] = rng.normal(size=(3, 3))
    batch = rng.integers(6, size=(7, 4)), rng.integers(3, size=(7, 4))
    loss, gradient = model.loss_and_gradient(*batch)
    for name, param in vars(model).items():
        perturbation = 1e-7 * rng.normal(size=param.shape)
        param += perturbation
        loss_delta = model.loss_and_gradient(*batch)[0] - loss
        param -= perturbation
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * perturbation).sum(), rel=1e-3
        )


def test_merges_overlapping_but_not_adjacent_spans():
    spans = [Span(0, 20, 22), Span(1, 0, 5), Span(2, 3, 15), Span(3, 14, 20)]
    assert merge_overlapping_spans(spans) == [Span(2, 0, 20), Span(0, 20, 22)]


@pytest.mark.parametrize(
    "kind, value",
    [
        (EMAIL, "jane [at] example [dot] org"),
        (PHONE, "(202) 555-0143"),
        (CARD, "1234" * 4),
    ],
)
def test_tagger_finds_spans_across_window_boundaries(tagger, kind, value):
    starts = range(190, 260)
    texts = [
        f"{generate_text(100)[: start - 1]} {value} {generate_text(101)}"
        for start in starts
    ]
    expected = [[(kind, start, start + len(value))] for start in starts]
    assert (
        np.mean(
            [
                predicted == target
                for predicted, target in zip(tagger.find(texts), expected)
            ]
        )
        >= 0.9
    )


def test_redacts_only_pii(spark, tagger):
    cases = {
        "😀 mail jo@example.org or call +1 202 555 0143.": "😀 mail [EMAIL] or call [PHONE].",
        "pay with 4111-1111-1111-1111 from 192.0.2.7 now": "pay with [CARD] from [IP] now",
        "please call 202-555-0143 later": "please call [PHONE] later",
        "root@192.0.2.7": "[EMAIL]",
        "mistyped as 4111 1111 1111 1112 once": "mistyped as [CARD] once",
        "order 9000111122223334 4111111111111111 paid": "order 9000111122223334 [CARD] paid",
        f"{generate_text(1, 5000)} jo@example.org": f"{generate_text(1, 5000)} [EMAIL]",
    }
    non_pii_texts = [
        "version 2.0.1 of 2024-06-20 costs $1,299.99",
        "build f49116955712345bdc",
    ]
    non_pii_texts += [
        "parcel 9000111122223334 is late",
        "see section 300.12.999.4 below",
    ]
    non_pii_texts += [text for _, text in edge_case_documents()]
    rows = redact(
        documents(spark, enumerate([*cases, *non_pii_texts])), tagger
    ).collect()
    assert [row.text for row in rows] == [*cases.values(), *non_pii_texts]
    assert_other_columns_preserved(rows)


def test_edge_case_documents_have_no_pii_spans(spark, tagger):
    rows = with_pii_spans(documents(spark, edge_case_documents()), tagger).collect()
    assert [
        (row.doc_id, row.text) for row in rows if row.spans == []
    ] == edge_case_documents()
    assert_other_columns_preserved(rows, "spans")


def test_tagger_learns_new_format_from_manual_labels(spark):
    texts = [
        f"{generate_text(n, 4)} tel/{n:07}/ {generate_text(-n, 4)}" for n in range(100)
    ]
    rows = [
        (text, [("phone", text.index("/") + 1, text.rindex("/"))]) for text in texts
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = fit_tagger(spark.createDataFrame([*rows, (None, None)], schema), steps=60)
    assert tagger.find(["ring me tel/7654321/ soon"]) == [[(PHONE, 12, 19)]]


def test_pii_spans_match_reference_on_sample_corpus(spark):
    text_by_id = dict(stored(get_data_dir("sf0.01"), "documents", "doc_id", "text"))
    rows = queries.personal_data_spans(spark, get_data_dir("sf0.01")).collect()
    assert len(rows) == len(text_by_id)
    for row in rows:
        spans = find_reference_spans(text_by_id[row.doc_id])
        serialized_spans = [
            f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans
        ]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in range(4)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
