"""Finding, for each probe set, the target sets with the highest Jaccard similarity.

This is an LSH forest (Bawa, Condie and Ganesan, 2005) laid out as sort orders. When all sets are
sorted by a sequence of min-hashes, the target that agrees longest with a probe is the nearest one
before or after it. So a sort finds it, and a crowd of near-copies costs linear work where a join
on hash buckets would pair them all.

If those neighbours agree with the probe on n min-hashes, a target of similarity s would have been
nearer with probability s^(n + 1). That gives each probe its chance of having missed a better target
in all orders so far, and the probe stays in the search until that chance is small.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    sort_array,
    when,
)

from casemart.functions.columns import once
from casemart.operators.groups import top_per_key, union_all
from casemart.operators.joins import lookup_join
from casemart.operators.minhash_orders import (
    ORDERS_PER_PASS,
    find_neighbour_candidates,
    build_set_sketches,
)
from casemart.runtime import materialize

# The number of min-hashes by which an order is sorted, until that leaves too many ties.
FIRST_KEY_LENGTH = 16


def most_similar(
    sets: DataFrame,
    threshold: float,
    keep: int,
    tolerance: float = 0.05,
    miss_chance: float = 0.03,
) -> DataFrame:
    """Up to `keep` rows of `probe_id`, `target_id` and exact `similarity` per probe.

    `sets` has `set_id`, `is_probe` and `tokens`, a non-empty sorted array of distinct hashes. Sets
    without an id are left out. For each probe, a target that reaches `threshold` and beats the best
    one found by over `tolerance` is missed with a probability of at most about `miss_chance`.
    """
    sets = build_set_sketches(sets.dropna(subset="set_id"))
    probes = sets.filter("is_probe")
    targets = sets.filter("NOT is_probe")
    pending = probes.selectExpr("number", "1D AS miss_chance", "double(NULL) AS best")
    matches, key_length = [], FIRST_KEY_LENGTH
    for seed in count():
        seen = find_neighbour_candidates(probes, targets, threshold, key_length, seed)
        compared = _filter_candidate_targets(targets, seen) if matches else targets
        found = _compute_similarities(seen.join(probes, "number"), compared)
        matches.append(
            _get_top_matches(found.filter(col("similarity") >= threshold), keep)
        )

        newest = matches[-1].groupBy("number").agg(F.max("similarity").alias("newest"))
        sought = coalesce(col("best") + tolerance, lit(threshold))
        pending = materialize(
            seen.join(pending.drop("agreements"), "number")
            .join(newest, "number", "left")
            .withColumn("best", greatest("best", "newest"))
            .withColumn("miss_chance", _updated_miss_probability(sought, key_length))
            .filter((sought < 1) & (col("miss_chance") > miss_chance))
            .select("number", "miss_chance", "best", "agreements")
        )
        longest = pending.agg(
            F.max(sort_array("agreements")[ORDERS_PER_PASS // 2])
        ).first()[0]
        if longest is None:
            found = union_all(matches).drop("number").repartition("probe_id").distinct()
            return _get_top_matches(found, keep)
        probes = materialize(probes.join(pending, "number", "left_semi"))
        if longest == key_length:
            key_length *= 2


def _filter_candidate_targets(targets: DataFrame, seen: DataFrame) -> DataFrame:
    """Later passes need few targets. Stored, their numbers are broadcast if their size allows."""
    numbers = materialize(seen.select(explode("candidates").alias("number")).distinct())
    return targets.join(numbers, "number", "left_semi")


def _get_top_matches(found: DataFrame, keep: int) -> DataFrame:
    ranking = [desc("similarity"), asc("target_id")]
    return materialize(top_per_key(found, ["probe_id"], ranking, keep).drop("place"))


def _updated_miss_probability(similarity: Column, key_length: int) -> Column:
    """`miss_chance` after the orders of a pass. An order whose whole key was tied tells nothing."""

    def after(chance: Column, agreement: Column) -> Column:
        missed_again = 1 - similarity ** (agreement + 1)
        return when(agreement < key_length, chance * missed_again).otherwise(chance)

    return aggregate("agreements", col("miss_chance"), after)


def _compute_similarities(probes: DataFrame, targets: DataFrame) -> DataFrame:
    pairs = probes.selectExpr(
        "number", "set_id AS probe_id", "tokens", "explode(candidates) AS candidate"
    )
    targets = targets.selectExpr(
        "number AS candidate", "set_id AS target_id", "tokens AS target"
    )
    shared = array_size(array_intersect("tokens", "target"))
    similarity = shared / (array_size("tokens") + array_size("target") - shared)
    return lookup_join(pairs, targets, "candidate", spread_by="probe_id").select(
        "number", "probe_id", "target_id", once(similarity).alias("similarity")
    )
