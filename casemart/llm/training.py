"""Sampling of labelled documents, and logistic regression for probability calibration."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from casemart.llm.columns import text_or_empty
from casemart.operators.groups import top_per_key
from casemart.operators.joins import small_lookup_join
from casemart.runtime import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_positive_documents(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return `doc_id` and `text` for labelled documents whose non-null labels are all 1."""
    positives = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
        .filter(col("label") == 1)
    )
    texts = docs.select("doc_id", "text")
    positive_ids = positives.select(col("doc_id").cast(texts.schema["doc_id"].dataType))
    return small_lookup_join(
        texts, positive_ids, "doc_id", "left_semi", spread_by="text"
    )


def bounded_sample(df: DataFrame, hash_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest hashes of `hash_cols`.

    With a plain sort and limit, every task would send `max_rows` rows to the final task. To avoid
    this, count the rows and prefilter to a hash range containing about twice the sample size.
    """
    sample_key = shiftrightunsigned(xxhash64(*hash_cols), 11) / 2**53
    fraction = (2 * max_rows + 100) / max(1, df.count())
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` documents, sampled by id hash.

    Null labels, null ids and ids with conflicting labels are excluded. Duplicate ids keep the text
    that sorts first. Ids are sampled before the join so that only the sampled texts are shuffled.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("greatest"),
        )
        .filter(col("label") == col("greatest"))
    )
    matched = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = bounded_sample(
        materialize(matched.select("doc_id", "label")), ["doc_id"], max_rows
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return top_per_key(texts, ["doc_id"], [col("text")], 1).drop("place")


def expit(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float = 1.0,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps and return the intercept and weights.

    One pseudo-example per class acts as a prior on the intercept, keeping the fit finite for
    single-class or empty input. `counts` gives the sample weight of each row.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    design = np.vstack([design, np.eye(1, design.shape[1]).repeat(2, axis=0)])
    counts = np.append(np.broadcast_to(counts, len(labels)), [1, 1])
    labels = np.append(labels, [0, 1])
    penalty = np.diag([0] + [ridge] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        losses = counts * (np.logaddexp(0, log_odds) - labels * log_odds)
        return losses.sum() + weights @ penalty @ weights / 2

    weights = np.zeros(design.shape[1])
    while True:
        probabilities = expit(design @ weights)
        gradient = design.T @ (counts * (probabilities - labels)) + penalty @ weights
        hessian = (design.T * (counts * probabilities) * (1 - probabilities)) @ design
        step = np.linalg.solve(hessian + penalty, gradient)
        if gradient @ step < 1e-8:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
