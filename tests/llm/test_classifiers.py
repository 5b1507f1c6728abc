"""Tests for the quality and toxicity classifiers. All insults and obfuscations are synthetic."""

import random
import string
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from casemart.llm import queries, string_kernel
from casemart.llm.quality_classifier import fit_quality_classifier, with_quality_score
from casemart.llm.rule_ensemble import fit_rule_ensemble
from casemart.llm.sentences import sentence_lists
from casemart.llm.toxicity import fit_toxicity, with_toxicity_score
from casemart.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    stored,
    table,
    write_corpus,
)
from tests.support import get_data_dir, get_query_plan, collect_sorted_rows

INSULTS = ("numbskull", "dimwit", "blockhead")


def assert_scores_edge_case_documents(scored_df):
    rows = scored_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == edge_case_documents()
    assert all(0 < row.score < 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )
    assert_other_columns_preserved(rows, "score")


def test_sample_respects_limit_and_excludes_ambiguous_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 1),
    ]
    labels = table(spark, "labels", label_rows)
    assert collect_sorted_rows(
        sample_labelled_documents(docs, labels, "quality", 9)
    ) == [(1, "a", 1), (2, "", 0)]
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


def test_sparse_rule_ensemble_learns_conjunction_and_spark_matches_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(0).random((4, 2000))))
    y_true = (features["a"] > 0.3) & (features["b"] <= 0.6)
    model = fit_rule_ensemble(
        {name: x[:1500] for name, x in features.items()}, y_true[:1500] * 1
    )
    assert len(model.weights) < 25
    top_rule = max(model.weights, key=model.weights.get)
    assert {(bound.feature, bound.above) for bound in top_rule} == {
        ("a", True),
        ("b", False),
    }

    scored_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(struct("*"))
    )
    probabilities = np.array(scored_df.collect()).ravel()
    activations = [
        np.all([bound.holds(features) for bound in rule], axis=0)
        for rule in model.weights
    ]
    log_odds = model.intercept + np.array(list(model.weights.values())) @ activations
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((probabilities > 0.5) == y_true)[1500:].mean() > 0.97


def test_quality_classifier_scores_edge_cases_without_python_udf(spark):
    texts = [
        generate_text(n).replace(" ", "### ") if n % 3 == 0 else generate_text(n)
        for n in range(60)
    ]
    labels = table(spark, "labels", [(n, int(n % 3 > 0)) for n in range(60)])
    model = fit_quality_classifier(documents(spark, enumerate(texts)), labels)
    scored_df = with_quality_score(documents(spark, edge_case_documents()), model)
    assert " if " in str(model) and "Python" not in get_query_plan(scored_df)
    assert_scores_edge_case_documents(scored_df)


def test_string_kernel_counts_gapped_subsequences():
    def featurize(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= string_kernel.MAX_GAPS:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.GAP_DECAY**gaps
                )
        return weights

    def dot(left, right):
        return sum(
            weight * featurize(right)[feature]
            for feature, weight in featurize(left).items()
        )

    words = ["dimwit", "dimxwit", "witdim", "a", "aaaaaaa", "naïve😀"]
    cosines = [
        [dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5 for b in words[:5]] for a in words
    ]
    kernel = string_kernel.Landmarks(words[:5]).kernel(words)
    assert kernel == pytest.approx(
        np.array(cosines) ** string_kernel.KERNEL_DEGREE, abs=1e-6
    )


def test_sentence_splitting_deobfuscates_and_respects_document_boundaries():
    texts = ["You D.i-m*wit! a b", "c d i m w i t", "", " ... 12 ", "go " * 33]
    assert sentence_lists(pa.array(texts)).to_pylist() == [
        [["you", "dimwit"], ["a", "b"]],
        [["cdimwit"]],
        [],
        [],
        [["go"] * 32, ["go"]],
    ]


def test_detects_insults_when_obfuscated_or_in_long_documents(spark):
    rng = random.Random(0)

    def make_text(seed, *insults):
        words = generate_text(seed, rng.randint(10, 120)).split()
        for insult in insults:
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    texts = [make_text(n, *rng.sample(INSULTS, n % 4 == 0)) for n in range(400)]
    labels = table(spark, "labels", [(n, None, int(n % 4 == 0)) for n in range(400)])
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)

    obfuscations = (
        "DIMWIT",
        "d.i.m.w.i.t",
        "d i m w i t",
        "numbsxkull",
        "blockkhead",
        "dim7wit",
    )
    toxic = [make_text(1000, word) for word in obfuscations] + [
        f"{generate_text(1, 900)} {'. '.join(INSULTS)}"
    ]
    clean = [make_text(seed) for seed in range(2000, 2050)] + [
        "",
        "the head of a block",
    ]
    scored_rows = with_toxicity_score(
        documents(spark, enumerate(toxic + clean)), model
    ).collect()
    assert [row.text for row in scored_rows if row.score >= 0.7] == toxic
    assert_scores_edge_case_documents(
        with_toxicity_score(documents(spark, edge_case_documents()), model)
    )


def test_learns_insult_from_variants_that_each_occur_once(spark):
    variants = [
        f"dunderhead{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnprst"
    ]
    texts = [
        f"{generate_text(n, 30)} {variants[n // 8] * (n % 8 == 0)}"
        for n in range(8 * len(variants))
    ]
    labels = table(spark, "labels", [(n, None, int(n % 8 == 0)) for n in range(280)])
    docs = documents(spark, enumerate(texts))
    held_out_df = with_toxicity_score(
        docs.filter("doc_id >= 280"), fit_toxicity(docs, labels)
    )
    assert [row.doc_id for row in held_out_df.collect() if row.score >= 0.7] == list(
        range(280, 320, 8)
    )


def generate_random_words(count):
    rng = random.Random(count)
    return ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(count)]


def fit_toxicity_on_texts(spark, toxic, clean):
    texts = toxic + clean
    labels = table(
        spark, "labels", [(n, None, int(n < len(toxic))) for n in range(len(texts))]
    )
    return fit_toxicity(documents(spark, enumerate(texts)), labels)


def get_flagged_texts(spark, model, texts):
    scored_rows = with_toxicity_score(
        documents(spark, enumerate(texts)), model
    ).collect()
    return [row.text for row in scored_rows if row.score >= 0.7]


def test_learns_all_insults_when_they_outnumber_landmarks(spark):
    insults = generate_random_words(300)
    toxic = [f"{insult} {generate_text(n, 12)}" for n, insult in enumerate(insults * 8)]
    model = fit_toxicity_on_texts(
        spark, toxic, [generate_text(n, 12) for n in range(3000, 10_000)]
    )
    unseen = [
        f"{insult} {generate_text(20_000 + n, 12)}" for n, insult in enumerate(insults)
    ]
    assert (
        get_flagged_texts(
            spark, model, unseen + [generate_text(30_000 + n, 12) for n in range(50)]
        )
        == unseen
    )


def test_toxic_near_duplicates_count_once_in_skewed_training_set(spark):
    rng = random.Random(0)
    benign_words = generate_random_words(400)

    def make_near_duplicate():
        words = [INSULTS[0], *benign_words]
        for position in rng.sample(range(1, len(words)), 4):
            words[position] = rng.choice(benign_words)
        return ". ".join(" ".join(words[i : i + 10]) for i in range(0, len(words), 10))

    toxic = [
        f"{insult} {generate_text(n, 60)}" for n, insult in enumerate(INSULTS * 12)
    ]
    clean = [generate_text(n, 60) for n in range(len(toxic), 600)]
    model = fit_toxicity_on_texts(
        spark, toxic + [make_near_duplicate() for _ in range(300)], clean
    )
    assert not set(benign_words) & set(model.svm.landmarks.words)
    unseen = [f"{insult} {generate_text(1000, 60)}" for insult in INSULTS]
    benign_texts = [f"{word} {generate_text(1001, 60)}" for word in benign_words]
    assert get_flagged_texts(spark, model, unseen + benign_texts) == unseen


def test_detects_insult_split_by_space_at_any_position(spark):
    toxic = [
        f"{insult} {generate_text(n, 60)}" for n, insult in enumerate(INSULTS * 30)
    ]
    clean = [generate_text(n, 60) for n in range(len(toxic), 400)] + [
        "Bolt the engine block head down."
    ]
    model = fit_toxicity_on_texts(spark, toxic, clean)
    split_insults = [
        f"{word[:i]} {word[i:]}" for word in INSULTS[:2] for i in range(1, len(word))
    ]
    positives = [
        f"{insult} {generate_text(1000, 60)}"
        for insult in [*split_insults, "numb skxull"]
    ]
    positives.append("go " * 31 + "dim wit")
    negatives = ["It was dim. Wit helps.", "so dim", "wit too", "the block head", ""]
    assert get_flagged_texts(spark, model, positives + negatives) == positives


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query):
    held_out_ids = [n for n in range(1000) if zlib.crc32(str(n).encode()) % 15 == 10]
    docs = [
        (n, f"{generate_text(n, 12)} {'dimwit ###' * (n % 2)}") for n in held_out_ids
    ]
    labels = [(n, n % 2, n % 2) for n in held_out_ids]
    scored_df = query(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    assert set(collect_sorted_rows(scored_df, "held_out", "score")) == {(True, 0.5)}


@pytest.mark.parametrize(
    "query, label, fold, accuracy",
    [
        (queries.quality_scores, "quality", (0, 5), 0.97),
        (queries.toxicity_scores, "toxic", (1, 3), 0.93),
    ],
)
def test_held_out_accuracy(spark, query, label, fold, accuracy):
    true_labels = dict(stored(get_data_dir("sf0.01"), "labels", "doc_id", label))
    rows = query(spark, get_data_dir("sf0.01")).collect()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % fold[1] == fold[0]) for r in rows
    )
    correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert np.mean(correct) >= accuracy
