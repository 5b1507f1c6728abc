"""URL filtering with allow/block rules, falling back to a classifier when no rule matches.

Separate character n-gram models are trained on accepted and rejected URLs. Their per-character
log-likelihood ratio is calibrated on held-out URLs to give an acceptance probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from casemart.llm.batches import map_slices, slice_by_weight
from casemart.llm.columns import ascii_lower
from casemart.llm.markov import N_BUCKETS, count_ngrams, log_likelihood_ratio
from casemart.llm.training import bounded_sample, expit, fit_logistic

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
HOLDOUT_MODULUS = 5

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_KEYWORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "popunder"),
    *("phishing", "spam", "warez"),
)


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    accepted: np.ndarray
    rejected: np.ndarray
    intercept: float
    slope: float

    def accept_chance(self, urls: pa.Array) -> pa.Array:
        ratios = log_likelihood_ratio(urls, self.accepted, self.rejected)
        return pa.array(expit(self.intercept + self.slope * ratios))


def with_url_verdict(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns of `with_rule`, the model's `accept_chance`, and the final `verdict`.

    If no rule matches, a URL is allowed when its acceptance probability is at least `threshold`.
    Null URLs are treated as empty, and long URLs are not truncated. Rows are scored independently,
    so duplicates get the same verdict.
    """
    probability = map_slices(_normalized_url(), model.accept_chance, "double")
    scored = with_rule(pages, rules).withColumn("accept_chance", probability)
    model_verdict = when(col("accept_chance") >= threshold, ALLOW).otherwise(BLOCK)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def with_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, plus the longest matching `rule` and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased. If the URL is null or has no `://`,
    host and path are empty. Ties go to the first rule in `rules`. If no rule matches, `rule` and
    `verdict` are null.
    """
    host, path = (
        regexp_extract(_url_or_empty(), HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        matches = in_domain & col("path").startswith(rule.path)
        rule_name = rule_name.when(matches, rule.name)
        verdict = verdict.when(matches, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def build_seed_examples(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_keywords: Sequence[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Build weakly labelled examples (`url`, `accepted`) from an unlabelled crawl.

    A URL is rejected if its host contains a blocked keyword, and accepted otherwise. URLs blocked
    only by a rule are excluded, since rules target a specific site or section and do not generalize.
    """
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(blocked_keywords)))
    parsed = with_rule(pages.select("url"), rules).filter(col("host") != "")
    eligible = parsed.filter(has_keyword | ~col("verdict").eqNullSafe(BLOCK))
    return eligible.select("url", (~has_keyword).alias("accepted"))


def fit_url_model(examples: DataFrame, max_calibration_rows: int = 50_000) -> UrlModel:
    """Count n-grams in all (`url`, `accepted`) examples and calibrate on a bounded holdout sample.

    Examples with a null label are excluded. With one class or none, every URL gets the base rate.
    """
    url = col("url")
    is_holdout = pmod(xxhash64(url), lit(HOLDOUT_MODULUS)) == 0
    labelled = examples.select(_normalized_url().alias("url"), "accepted").dropna()
    table_idx = 2 * is_holdout.cast("int") + col("accepted").cast("int")
    rejected, accepted, holdout_rejected, holdout_accepted = _build_count_tables(
        labelled.select(url, table_idx), 4
    )

    sample = bounded_sample(
        labelled.filter(is_holdout).distinct(), ["url"], max_calibration_rows
    )
    sample = sample.toArrow()
    ratios = log_likelihood_ratio(sample["url"].combine_chunks(), accepted, rejected)
    ratios *= accepted.any() and rejected.any()
    intercept, slope = fit_logistic(
        ratios[:, None], sample["accepted"].to_numpy(), ridge=0.01
    )
    return UrlModel(
        accepted + holdout_accepted, rejected + holdout_rejected, intercept, slope
    )


def _url_or_empty() -> Column:
    return coalesce("url", lit(""))


def _normalized_url() -> Column:
    """Normalize case and digits, which carry no signal and would make the n-gram counts sparse."""
    return regexp_replace(ascii_lower(_url_or_empty()), "[1-9]", "0")


def _build_count_tables(df: DataFrame, n_tables: int) -> np.ndarray:
    """Build n-gram count tables from (string, table index) rows, pre-aggregating per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_tables, N_BUCKETS), np.int64)
        for batch in batches:
            for table_idx in range(n_tables):
                strings = batch[0].filter(pc.equal(batch[1], table_idx))
                for chunk in slice_by_weight(
                    pc.binary_length(strings).to_numpy(), 1 << 19
                ):
                    counts[table_idx] += count_ngrams(strings[chunk])
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.take(nonzero_indices)}
        )

    partial_counts = df.mapInArrow(count_partition, "cell long, count long")
    totals = partial_counts.groupBy("cell").sum("count").toArrow()
    counts = np.zeros((n_tables, N_BUCKETS), np.float32)
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return counts
