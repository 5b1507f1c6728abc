"""Document toxicity scoring with a sentence-level string-kernel SVM.

Labels are per document, and most sentences in a toxic document are harmless. A sentence is
therefore labelled toxic only if its document is toxic and it contains a toxic keyword, a word that
rarely occurs elsewhere. All sentences in a clean document are labelled clean. The landmarks cover
all toxic keywords and the clean words most similar to them. A final logistic regression calibrates
a document's sentence margins into a probability.
"""

import math
import random
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from casemart.llm.batches import to_list_array, map_slices
from casemart.llm.columns import sigmoid, text_or_empty
from casemart.llm.copy_weights import FULL_WEIGHT, with_duplicate_weight
from casemart.llm.sentences import sentence_lists, split_sentences
from casemart.llm.split_words import SplitWordScorer
from casemart.llm.string_kernel import KernelSvm, Landmarks, fit_kernel_svm
from casemart.llm.training import fit_logistic, sample_labelled_documents
from casemart.runtime import materialize

SVM_COST = 10.0
MISSPELLED_COST = 1.0
MIN_TOXIC_SHARE = 0.7
WORD_CACHE_SIZE = 500_000
N_DOCUMENT_FEATURES = 3

# Prefix lengths used for stemming: longer words that share a prefix may be inflections of one word.
STEM_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    svm: KernelSvm
    split_words: SplitWordScorer
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 10_000,
    max_sentences: int = 20_000,
    n_landmarks: int = 256,
) -> ToxicityModel:
    """Fit the model on up to `max_documents` labelled documents, which may be single sentences.

    Exact and near duplicates share the weight of one document at every step. The SVM is trained on
    a sample of `max_sentences`, plus one sentence per toxic keyword. Every keyword is assigned to
    one of the `n_landmarks`, regardless of the keyword count. If no word separates the classes,
    e.g. with a single class or no labels, every document gets the base rate.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, label_col, max_documents)
    )
    sample = with_duplicate_weight(sample, within="label")
    tokenized = map_slices(col("text"), sentence_lists, "array<array<string>>")
    sentences = materialize(
        sample.select(explode(tokenized).alias("words"), "label", "weight")
        .groupBy("words", "label")
        .agg(least(F.sum("weight") / FULL_WEIGHT, lit(1.0)).alias("weight"))
    )

    keywords = materialize(_find_toxic_keywords(sentences))
    toxic = _sample_toxic_sentences(sentences, keywords, max_sentences // 5)
    clean = sentences.filter(col("label") == 0).orderBy(_weighted_sample_key())
    clean = clean.limit(max_sentences - min(len(toxic), max_sentences // 5)).toArrow()
    ranked = keywords.toArrow().sort_by([("lean", "descending"), ("word", "ascending")])
    svm = _fit_sentence_svm(toxic, clean, ranked["word"].to_pylist(), n_landmarks)
    split_scorer = SplitWordScorer(
        svm, ranked["word"].to_pylist(), clean["words"].to_pylist()
    )

    sort_key = xxhash64("text", "label").alias("key")
    table = sample.select(
        sort_key,
        "label",
        "weight",
        _document_features(svm, split_scorer).alias("evidence"),
    )
    table = table.toArrow().sort_by("key")
    features = (
        table["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_DOCUMENT_FEATURES)
    )
    sample_weights = table["weight"].to_numpy() / FULL_WEIGHT
    calibration = fit_logistic(
        features, table["label"].to_numpy(), counts=sample_weights
    )
    return ToxicityModel(svm, split_scorer, calibration)


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the document is toxic. Requires no shuffle.

    Every sentence is scored, without truncation. Null and empty texts score the same as a text with
    no suspect sentences. The score depends only on the text, so duplicate texts get equal scores.
    """
    intercept, *weights = model.calibration.tolist()
    features = _document_features(model.svm, model.split_words)
    terms = zip_with(features, lit(weights), lambda value, weight: value * weight)
    log_odds = aggregate(terms, lit(intercept), lambda acc, term: acc + term)
    return docs.withColumn("score", sigmoid(log_odds))


def _document_features(svm: KernelSvm, split_scorer: SplitWordScorer) -> Column:
    """Compute each text's maximum sentence toxicity, log insult count and log insult density.

    One insult raises a sentence's margin from -1 to about 1, so a larger margin counts as several.
    Consecutive repeats of a word count once, so that weak matches do not add up to an insult.
    """
    score_cache: dict[str, float] = {}

    def extract_features(texts: pa.Array) -> pa.Array:
        tokenized = split_sentences(texts)
        vocabulary = tokenized.vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(score_cache) > WORD_CACHE_SIZE:
            score_cache.clear()
        uncached_words = list(set(vocabulary).difference(score_cache))
        score_cache.update(
            zip(uncached_words, svm.word_scores(uncached_words).tolist())
        )
        scores = np.fromiter(map(score_cache.__getitem__, vocabulary), float).take(
            tokenized.words
        )
        is_repeat = tokenized.words == np.roll(tokenized.words, 1)
        is_repeat[tokenized.sentence_offsets[:-1]] = False
        scores[is_repeat] = 0
        split_scorer.rescore(tokenized, vocabulary, scores)

        margins = svm.bias + np.add.reduceat(scores, tokenized.sentence_offsets[:-1])
        toxicity = np.clip(margins + 0.5, 0, 1)
        insults = toxicity * np.maximum(1, (margins + 1) / 2)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(tokenized.text_offsets))
        max_toxicity = np.zeros(len(texts))
        n_insults = np.bincount(text_idx, insults, len(texts))
        np.maximum.at(max_toxicity, text_idx, toxicity)
        n_words = np.diff(tokenized.sentence_offsets[tokenized.text_offsets])
        insult_density = 1000 * n_insults / (n_words + 100)
        features = np.column_stack(
            [max_toxicity, np.log1p(n_insults), np.log1p(insult_density)]
        )
        return to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * N_DOCUMENT_FEATURES
        )

    return map_slices(text_or_empty(), extract_features, "array<double>")


def _find_toxic_keywords(sentences: DataFrame) -> DataFrame:
    """Find words significantly associated with toxic documents, correcting for multiple testing.

    Sentences are weighted so that duplicates of one toxic document do not inflate significance.
    Individual inflections may be too rare to be significant, so their stems are tested as well.
    Returns each `word` with `lean`, the weighted fraction of its sentences from toxic documents.
    """
    toxic, total = col("toxic"), col("total")
    toxic_share = (toxic / total).alias("lean")
    counts = materialize(
        sentences.select(
            explode(array_distinct("words")).alias("word"), "label", "weight"
        )
        .groupBy("word")
        .agg(
            F.sum(col("label") * col("weight")).alias("toxic"),
            F.sum("weight").alias("total"),
        )
    )
    base_rate = counts.agg(F.sum(toxic) / F.sum(total)).first()[0]
    if base_rate in (None, 0, 1):
        return counts.select("word", toxic_share).limit(0)
    log_likelihood_ratio = sum(
        count * log(greatest(count, lit(1 / FULL_WEIGHT)) / (total * prior))
        for count, prior in ((toxic, base_rate), (total - toxic, 1 - base_rate))
    )
    is_mostly_toxic = toxic >= max(MIN_TOXIC_SHARE, (1 + base_rate) / 2) * total

    def filter_significant(df: DataFrame) -> DataFrame:
        return df.filter(
            is_mostly_toxic
            & (log_likelihood_ratio > math.log(df.filter(total > 3).count() + 1))
        )

    stems = [when(length("word") > n, substring("word", 1, n)) for n in STEM_LENGTHS]
    stemmed = counts.withColumn("stem", explode(array_compact(array(*stems))))
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"), F.sum(total).alias("total")
    )
    inflected = (
        stemmed.filter(is_mostly_toxic)
        .join(filter_significant(stem_counts), "stem", "left_semi")
        .drop("stem")
    )
    return (
        filter_significant(counts)
        .unionByName(inflected)
        .select("word", toxic_share)
        .distinct()
    )


def _weighted_sample_key() -> Column:
    """Return a deterministic pseudorandom sort key that favours higher-weight sentences."""
    return shiftrightunsigned(xxhash64("words"), 11) / col("weight")


def _sample_toxic_sentences(
    sentences: DataFrame, keywords: DataFrame, n_samples: int
) -> pa.Table:
    """Sample toxic sentences, also including the first one in sample order for each keyword."""
    toxic = sentences.filter(col("label") == 1).select(
        _weighted_sample_key().alias("lot"), "words", "weight"
    )
    matched = toxic.withColumn("word", explode("words")).join(
        broadcast(keywords), "word"
    )
    sample = matched.select(toxic.columns).distinct().orderBy("lot").limit(n_samples)
    first_per_keyword = matched.groupBy("word").agg(
        F.min(struct(toxic.columns)).alias("first")
    )
    return (
        sample.union(first_per_keyword.select("first.*"))
        .distinct()
        .toArrow()
        .sort_by("lot")
    )


def _fit_sentence_svm(
    toxic_rows: pa.Table, clean_rows: pa.Table, keywords: list[str], n_landmarks: int
) -> KernelSvm:
    """Fit the sentence SVM on augmented training data.

    Sentences with a letter inserted into each keyword are added as toxic examples, and isolated
    keyword halves as clean ones. Keywords get up to three quarters of the landmarks. If there are
    more keywords than that, adjacent ones share a landmark.
    """
    toxic = toxic_rows["words"].to_pylist()
    clean = clean_rows["words"].to_pylist()
    clean_word_counts = Counter(word for sentence in clean for word in sentence)
    non_keywords = sorted(set(clean_word_counts).difference(keywords))
    kernel_rows = Landmarks(keywords).kernel_rows(non_keywords)
    similarity = np.concatenate([kernel.sum(axis=1) for kernel in kernel_rows])
    similarity *= np.sqrt([clean_word_counts[word] for word in non_keywords])
    n_pools = min(len(keywords), max(1, 3 * n_landmarks // 4))
    top_indices = np.argsort(-similarity, kind="stable")[: n_landmarks - n_pools]
    similar_words = [non_keywords[idx] for idx in top_indices if similarity[idx]]
    landmarks = Landmarks(keywords + similar_words)
    pool_ids = np.arange(len(keywords)) * n_pools // max(1, len(keywords))
    pool_ids = np.append(pool_ids, n_pools + np.arange(len(similar_words)))

    rng, keyword_set = random.Random(0), set(keywords)

    def misspell(word: str) -> str:
        pos = rng.randint(1, len(word))
        return word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]

    misspelled = [
        [misspell(word) if word in keyword_set else word for word in sentence]
        for sentence in toxic
    ]
    halves = [
        [half]
        for word in keywords
        for midpoint in (len(word) // 2, (len(word) + 1) // 2)
        for half in (word[:midpoint], word[midpoint:])
        if half and half not in keyword_set
    ]
    sizes = [len(clean + halves), len(toxic), len(misspelled)]
    labels = np.repeat([0, 1, 1], sizes)
    costs = np.repeat([SVM_COST, SVM_COST, MISSPELLED_COST], sizes)
    costs *= np.concatenate(
        [clean_rows["weight"], [1] * len(halves), *[toxic_rows["weight"]] * 2]
    )
    return fit_kernel_svm(
        clean + halves + toxic + misspelled, labels, costs, landmarks, pool_ids
    )
