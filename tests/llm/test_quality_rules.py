import math
import random

import pytest

from casemart.llm import check_sql, queries
from casemart.llm.copy_weights import FULL_WEIGHT, with_duplicate_weight
from casemart.llm.quality_rules import (
    LikelihoodRatio,
    drop_low_quality,
    fit_likelihood_ratio,
    with_quality_verdict,
)
from tests.llm.corpus import (
    assert_matches_sql,
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    stored,
    write_corpus,
)
from tests.support import get_data_dir, get_query_plan

NEUTRAL_MODEL = LikelihoodRatio((0,))


def make_distinct_words(count: int) -> str:
    return " ".join(chr(0x4E00 + i) for i in range(count))


def test_quality_counts_and_threshold_boundaries(spark):
    repeated_phrase = "a b c d e a b c d e "
    cases = {
        None: (0, 0, 0, 0, 0, False),
        make_distinct_words(9): (9, 9, 0, 0, 0, False),
        make_distinct_words(10): (10, 10, 0, 0, 0, True),
        "<b>😀 #1\n\n \n \n<b>😀 #1\n<b>😀 #1\r": (6, 18, 9, 1, 0, False),
        "a a a a a a": (6, 6, 0, 0, 6, False),
        repeated_phrase + make_distinct_words(40): (50, 50, 0, 0, 10, True),
        repeated_phrase + make_distinct_words(39): (49, 49, 0, 0, 10, False),
    }
    docs_df = documents(spark, enumerate(cases))
    rows = with_quality_verdict(docs_df, NEUTRAL_MODEL, min_log_ratio=0).collect()
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    )
    assert {row.text: tuple(row[name] for name in columns) for row in rows} == cases
    assert_other_columns_preserved(rows, "n_words", "kept")

    retained_rows = drop_low_quality(docs_df, NEUTRAL_MODEL, min_log_ratio=0).collect()
    assert [row.text for row in retained_rows] == [
        text for text, expected in cases.items() if expected[-1]
    ]
    assert_other_columns_preserved(retained_rows)


def test_log_ratio_matches_smoothed_multinomials(spark):
    trusted_df = documents(spark, [(1, "a a")])
    raw_df = documents(spark, [(1, "a a"), (2, "b b")])
    model = fit_likelihood_ratio(trusted_df, raw_df, smoothing=1)
    ratios = [row.log_ratio for row in with_quality_verdict(raw_df, model).collect()]
    # Half of the raw n-grams are trusted, so the expected count is 1 per unigram and 0.5 per bigram.
    trusted_ratio = (2 * math.log(3 / 2) + math.log(2 / 1.5)) / 3
    untrusted_ratio = (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3
    assert ratios == pytest.approx([trusted_ratio, untrusted_ratio], abs=1e-3)


def test_duplicates_split_weight_and_shared_boilerplate_is_ignored(spark):
    texts_with_footer = [
        f"{generate_text(seed)}\nAll rights are reserved by the authors."
        for seed in range(20)
    ]
    rows = [
        (text, "a")
        for text in [*texts_with_footer, *[generate_text(99)] * 4, None, "", "short"]
    ]
    texts_df = spark.createDataFrame(
        [*rows, (generate_text(99), "b")], "text string, part string"
    )
    weights = [
        row.weight / FULL_WEIGHT
        for row in with_duplicate_weight(texts_df, "part").collect()
    ]
    assert weights == [*[1] * 20, *[0.25] * 4, 0.5, 0.5, 1, 1]
    joined_rows = with_duplicate_weight(texts_df, "part", 1).collect()
    assert [row.weight / FULL_WEIGHT for row in joined_rows] == weights
    assert with_duplicate_weight(texts_df.limit(0), "part").collect() == []


@pytest.mark.parametrize("max_common", [1, 16, 1 << 20])
def test_weights_are_independent_of_broadcast_limit(spark, as_if_huge, max_common):
    count_by_text = {
        generate_text(1): 1,
        generate_text(2): 2,
        generate_text(3): 4,
        generate_text(4): 32,
        "short": 2,
        None: 2,
    }
    rows = [(text, "a") for text, count in count_by_text.items() for _ in range(count)]
    texts_df = spark.createDataFrame(rows, "text string, part string")
    weighted_rows = with_duplicate_weight(texts_df, "part", max_common).collect()
    assert len(weighted_rows) == len(rows)
    assert {(row.text, FULL_WEIGHT / row.weight) for row in weighted_rows} == set(
        count_by_text.items()
    )


@pytest.mark.parametrize("n_edits", [0, 4])
def test_keeps_high_quality_text_when_unlabelled_duplicates_are_a_third_of_corpus(
    spark, tmp_path, n_edits
):
    docs = stored(get_data_dir("sf0.01"), "documents", "doc_id", "text")
    quality_by_id = dict(stored(get_data_dir("sf0.01"), "labels", "doc_id", "quality"))
    original = next(
        text
        for doc_id, text in docs
        if quality_by_id.get(doc_id) and 1500 < len(text) < 2500
    )
    rng, words = random.Random(0), original.split(" ")

    def make_duplicate():
        edited = list(words)
        for pos in rng.sample(range(len(words)), n_edits):
            edited[pos] = rng.choice(words)
        return " ".join(edited)

    duplicate_docs = [(-i, make_duplicate()) for i in range(1, len(docs) // 2)]
    source_dir = write_corpus(
        tmp_path, documents=docs + duplicate_docs, labels=quality_by_id.items()
    )
    rows = queries.quality_verdicts(spark, source_dir).collect()
    assert all(row.kept for row in rows if row.doc_id < 0)
    low_quality_verdicts = [
        row.kept for row in rows if quality_by_id.get(row.doc_id) == 0
    ]
    assert sum(low_quality_verdicts) <= 0.05 * len(low_quality_verdicts)


def test_unlabelled_edge_case_documents_fall_back_to_count_rules(spark, tmp_path):
    source_dir = write_corpus(
        tmp_path, documents=edge_case_documents(), labels=[(None, 1, 0), (6,)]
    )
    result_df = queries.quality_verdicts(spark, source_dir)
    assert_matches_sql(result_df, source_dir, check_sql.BASE_QUALITY_COUNTS)
    assert all(row.kept != row.base_failed for row in result_df.collect())


def test_verdicts_match_labels_without_python_udf_or_shuffle(spark):
    source_dir = get_data_dir("sf0.001")
    result_df = queries.quality_verdicts(spark, source_dir)
    assert_matches_sql(result_df, source_dir, check_sql.BASE_QUALITY_COUNTS)
    quality_by_id = dict(stored(source_dir, "labels", "doc_id", "quality"))
    evaluated_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in quality_by_id and not row.base_failed
    ]
    assert {(quality_by_id[row.doc_id], row.kept) for row in evaluated_rows} == {
        (0, False),
        (1, True),
    }
    assert "Python" not in get_query_plan(
        result_df
    ) and "Exchange" not in get_query_plan(result_df)
