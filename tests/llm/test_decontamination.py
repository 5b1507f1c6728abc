from casemart.llm import check_sql, decontamination, queries
from casemart.llm.decontamination import drop_contaminated, with_contamination
from tests.llm.corpus import (
    assert_matches_sql,
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support import get_data_dir


def make_numbered_words(first: int, last: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(first, last + 1))


BENCHMARK_ITEMS = [
    (10, make_numbered_words(1, 20)),
    (9, "Short, item!"),
    (8, "..."),
    (7, None),
    (6, make_numbered_words(8, 20)),
]


def test_contamination_requires_full_ngram_matches_and_five_percent_overlap(spark):
    cases = {
        make_numbered_words(1, 12): (12, 0, [], False),
        make_numbered_words(1, 13).upper().replace(" ", ",\n"): (13, 13, [10], True),
        make_numbered_words(1, 20): (20, 20, [6, 10], True),
        f"{make_numbered_words(1, 6)} odd {make_numbered_words(7, 18)}": (
            19,
            0,
            [],
            False,
        ),
        f"{make_numbered_words(1, 247, 'x')} {make_numbered_words(2, 14)}": (
            260,
            13,
            [10],
            True,
        ),
        f"{make_numbered_words(2, 14)} {make_numbered_words(1, 248, 'x')}": (
            261,
            13,
            [10],
            False,
        ),
        "a short item, a SHORT-item; short": (7, 4, [9], True),
        "short": (1, 0, [], False),
        None: (0, 0, [], False),
    }
    docs_df = documents(spark, enumerate(cases))
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    rows = with_contamination(docs_df, benchmark_df).collect()
    assert {
        r.text: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows
    } == cases
    assert_other_columns_preserved(rows, "n_words", "n_hit")

    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert {row.text for row in clean_rows} == {
        text for text, expected in cases.items() if not expected[3]
    }
    assert_other_columns_preserved(clean_rows)


def test_edge_cases_and_skewed_passage_match_sql_with_saturated_prefilter(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(decontamination, "SIEVE_ROWS", 1)
    items = [
        *BENCHMARK_ITEMS,
        (1, generate_text(6, 30)),
        (1, generate_text(6, 30)),
        (None, generate_text(9, 15)),
        (2, "la " * 14),
    ]
    items += [(3, "one"), (4, "İstanbul éé"), (5, "İstanbul Éé")]
    skewed_docs = [
        (doc_id, f"{generate_text(doc_id, 5)} {make_numbered_words(1, 20)}")
        for doc_id in range(100, 140)
    ]
    source_dir = write_corpus(
        tmp_path, documents=edge_case_documents() + skewed_docs, benchmark=items
    )
    result_df = queries.benchmark_overlap(spark, source_dir)
    assert_matches_sql(result_df, source_dir, check_sql.BENCHMARK_OVERLAP)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = with_contamination(
        documents(spark, [(1, "some words")]), table(spark, "benchmark", [])
    )
    assert result_df.select("n_words", "n_hit", "contaminated").collect() == [
        (2, 0, False)
    ]


def test_benchmark_overlap_matches_sql_on_sample_corpus(spark):
    result_df = queries.benchmark_overlap(spark, get_data_dir("sf0.001"))
    assert_matches_sql(result_df, get_data_dir("sf0.001"), check_sql.BENCHMARK_OVERLAP)
    assert not result_df.filter("contaminated").isEmpty()
