"""All URLs in these tests are synthetic."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from casemart.llm import check_sql, markov, queries
from casemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    build_seed_examples,
    with_rule,
    with_url_verdict,
)
from tests.llm.corpus import (
    assert_matches_sql,
    assert_other_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_data_dir, collect_sorted_rows


def test_likelihoods_match_reference_interpolated_ngram_model():
    def iter_ngrams(text):
        padded = "^" * markov.MAX_ORDER + text + "^"
        for pos in range(markov.MAX_ORDER, len(padded)):
            yield [
                (padded[pos - order : pos], padded[pos])
                for order in range(markov.MAX_ORDER + 1)
            ]

    def compute_mean_log_prob(text, corpus):
        ngram_counts = Counter(
            ngram for url in corpus for ngrams in iter_ngrams(url) for ngram in ngrams
        )
        context_counts = Counter(context for context, _ in ngram_counts.elements())
        total_log_prob = 0
        for ngrams in iter_ngrams(text):
            prob = 1 / 257
            for ngram in ngrams:
                prob = ngram_counts[ngram] + markov.SMOOTHING * prob
                prob /= context_counts[ngram[0]] + markov.SMOOTHING
            total_log_prob += math.log(prob)
        return total_log_prob / (len(text) + 1)

    allowed_urls = ["news.org/a", "", "news.net"]
    blocked_urls = ["win-big.biz"]
    test_urls = ["", "news.biz", "win"]
    count_tables = (
        markov.count_ngrams(pa.array(corpus)) for corpus in (allowed_urls, blocked_urls)
    )
    expected = [
        compute_mean_log_prob(url, allowed_urls)
        - compute_mean_log_prob(url, blocked_urls)
        for url in test_urls
    ]
    assert markov.log_likelihood_ratio(
        pa.array(test_urls), *count_tables
    ) == pytest.approx(expected)


def test_rules_handle_edge_case_urls(spark, tmp_path):
    cases = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?next=/en/": ("example.net", "", None, ALLOW),
        "x://org/fr/?u=http://a.net/": ("org", "/fr/", "org/fr/", ALLOW),
        "http://É.example.com:80/de/\nx": ("É.example.com:80", "/de/\nx", None, ALLOW),
        "http://example.com/de/"
        + "a" * 10**5: ("example.com", "/de/" + "a" * 10**5)
        + ("example.com/de/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    source_dir = write_corpus(
        tmp_path, pages=[*enumerate(cases), (None, None), (None, None)]
    )
    result_df = queries.url_verdicts(spark, source_dir)
    assert [row[1:5] for row in collect_sorted_rows(result_df)] == [
        cases[None],
        cases[None],
        *cases.values(),
    ]
    assert_matches_sql(result_df, source_dir, check_sql.URL_RULE_MATCHES)


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [UrlRule(BLOCK, "b", "/xy"), UrlRule(ALLOW, "a.b", "/")]
    pages_df = table(spark, "pages", [(1, "http://a.b/xy")])
    assert with_rule(pages_df, rules).first().verdict == BLOCK
    assert with_rule(pages_df, rules[::-1]).first().verdict == ALLOW


def test_model_blocks_similar_hosts_without_seed_word_match(spark):
    benign_hosts = [word.strip(".") for word in generate_text(1, 600).split()]
    hosts = [
        ("casino-win", "free-bets")[n % 2] if n % 5 == 0 else benign_hosts[n]
        for n in range(600)
    ]
    training_pages = [
        (n, f"https://{host}.example/{n}") for n, host in enumerate(hosts)
    ]
    model = fit_url_model(
        build_seed_examples(table(spark, "pages", training_pages), [])
    )
    expected_verdicts = {
        "casinowin": BLOCK,
        "free-betz": BLOCK,
        benign_hosts[1]: ALLOW,
        f"{benign_hosts[2]}s": ALLOW,
    }
    pages_df = table(
        spark,
        "pages",
        enumerate(f"https://{host}.example/7" for host in expected_verdicts),
    )
    rows = with_url_verdict(with_conflicting_columns(pages_df), [], model).collect()
    assert [row.verdict for row in rows] == list(expected_verdicts.values())
    assert_other_columns_preserved(rows, "host", "verdict")


def test_url_verdicts_match_sql_on_sample_crawl(spark):
    result_df = queries.url_verdicts(spark, get_data_dir("sf0.01"))
    assert_matches_sql(result_df, get_data_dir("sf0.01"), check_sql.URL_RULE_MATCHES)
    assert set(collect_sorted_rows(result_df.filter("rule IS NULL"), "verdict")) == {
        (ALLOW,),
        (BLOCK,),
    }
