"""Operators match their native Spark equivalents and distribute hot keys across partitions."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from casemart.operators.components import connected_components
from casemart.operators.groups import latest_per_key, top_per_key
from casemart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    as_of_join,
    attach_totals,
    lookup_join,
    small_lookup_join,
)
from casemart.operators.ordered import (
    CHUNK_COLUMN,
    OrderedGroups,
    last_known,
    next_known,
    next_row,
    previous_row,
    running_count,
)
from casemart.operators.skew import HotKeys, find_hot_keys
from casemart.session import settings
from tests.support import find_reference_components, get_query_plan, collect_sorted_rows

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def make_skewed_dataframe(spark, num_rows: int):
    """Build rows where a third share key 0 and a timestamp, and a tenth of the rest have a null key."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 997 END AS key",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000007'"
        " + make_dt_interval(0, 0, int(id % 3 * hash(id) % 5)) AS at",
        "CASE WHEN hash(id) % 40 = 0 THEN id END AS rare",
    )


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_are_found_from_a_sample(spark):
    df = make_skewed_dataframe(spark, 400_000)
    hot_keys = find_hot_keys(df, "key")
    assert collect_sorted_rows(
        df.filter(hot_keys.contains("key")).select("key").distinct()
    ) == [(None,), (0,)]
    assert not find_hot_keys(df, "id")
    assert not find_hot_keys(df.limit(0), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, as_if_huge, how):
    df = make_skewed_dataframe(spark, 900)
    lookup_df = spark.range(600).selectExpr("nullif(id DIV 2, 5) AS key", "id AS found")
    salted_df = lookup_join(df, lookup_df, "key", how, spread_by="id")
    assert "_salt" in get_query_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    df = make_skewed_dataframe(spark, 3)
    lookup_df = spark.range(3).toDF("key")
    with pytest.raises(ValueError):
        lookup_join(df, lookup_df, "key", "full", spread_by="id")
    with pytest.raises(TypeError):
        lookup_join(df, lookup_df.selectExpr("int(key)"), "key", spread_by="id")


def test_hot_key_is_split_across_partitions(spark):
    df = make_skewed_dataframe(spark, 300_000)
    lookup_df = spark.range(997).toDF("key")
    with settings(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": 32}
    ):
        assert get_max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
        assert (
            get_max_partition_fraction(
                lookup_join(df, lookup_df, "key", "left", spread_by="id")
            )
            < 0.08
        )
        numbered = OrderedGroups.of(df, ["key"], ["at", "id"]).with_columns(
            n=running_count()
        )
        assert get_max_partition_fraction(numbered.rows.filter("n > 0")) < 0.08


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = make_skewed_dataframe(spark, 100)
    lookup_df = spark.range(50).toDF("key")
    for limit, is_broadcast in [(10_000, True), (100, False)]:
        with settings(
            spark, NO_BROADCAST_NO_AQE_CONF | {BROADCAST_LIMIT_SETTING: limit}
        ):
            joined_df = small_lookup_join(df, lookup_df, "key", spread_by="id")
            assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("hot", [None, HotKeys()], ids=["cut", "whole"])
def test_ordered_functions_match_native_window_functions(spark, as_if_huge, hot):
    df = make_skewed_dataframe(spark, 3000)
    sparse_col = col("rare")
    groups = OrderedGroups.of(df, ["key"], ["at", "id"], hot)
    assert (groups.pieces.select(CHUNK_COLUMN).distinct().count() > 8) == (hot is None)
    actual = groups.with_columns(
        previous=previous_row("id", "rare"),
        next=next_row("id"),
        before=last_known(sparse_col),
        after=next_known(sparse_col),
        place=running_count(),
    ).with_columns(after_rare=running_count(isnotnull("previous.rare")))

    asc_window = Window.partitionBy("key").orderBy("at", "id")
    desc_window = Window.partitionBy("key").orderBy(desc("at"), desc("id"))
    expected_df = df.select(
        "*",
        lag(struct("id", "rare")).over(asc_window).alias("previous"),
        lead(struct("id")).over(asc_window),
        last(sparse_col, ignorenulls=True).over(asc_window),
        last(sparse_col, ignorenulls=True).over(desc_window),
        row_number().over(asc_window),
    ).select("*", F.count("previous.rare").over(asc_window))
    assert collect_sorted_rows(actual.rows) == collect_sorted_rows(expected_df)


def test_chained_ordered_calls_scan_input_once(spark, as_if_huge):
    groups = OrderedGroups.of(make_skewed_dataframe(spark, 300), ["key"], ["at", "id"])
    chained = groups.with_columns(n=running_count()).with_columns(
        previous=previous_row("n")
    )
    assert get_query_plan(chained.rows).count("Range (") == 1


def test_salt_bucket_count_scales_with_key_frequency(spark, as_if_huge):
    df = make_skewed_dataframe(spark, 3000)
    bucket_counts = dict(
        df.select("key", find_hot_keys(df, "key").pieces_of("key")).collect()
    )
    assert (bucket_counts[0], bucket_counts[None], bucket_counts[1]) == (16, 4, 1)


def test_ordered_groups_scale_to_thousands_of_chunks(spark):
    df = make_skewed_dataframe(spark, 300_000)
    hot_keys = replace(find_hot_keys(df, "key"), piece_rows=16)
    numbered = OrderedGroups.of(df, ["key"], ["at", "id"], hot_keys).with_columns(
        n=running_count()
    )
    expected_row_number = row_number().over(
        Window.partitionBy("key").orderBy("at", "id")
    )
    assert numbered.pieces.select(CHUNK_COLUMN).distinct().count() > 5000
    assert (
        numbered.rows.withColumn("plain", expected_row_number)
        .filter("n <> plain")
        .isEmpty()
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, as_if_huge, forward):
    rng = random.Random(1)

    def make_events(count: int) -> list[tuple]:
        keys = ["a", "a", "a", "b", "c", None]
        timestamps = [
            datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(30)
        ]
        return [(rng.choice(keys), rng.choice(timestamps), n) for n in range(-5, count)]

    probes = make_events(400)
    versions = make_events(30) * 2
    joined_df = as_of_join(
        spark.createDataFrame(probes, "key string, at timestamp_ntz, id long"),
        spark.createDataFrame(
            versions, "key string, since timestamp_ntz, version long"
        ),
        "key",
        row_order=("at", "id"),
        version_order=("since", "version"),
        name="then",
        forward=forward,
    )

    def find_version(key: str | None, as_of: datetime) -> tuple | None:
        key_versions = [
            version[1:] for version in versions if key and version[0] == key
        ]
        if forward:
            return min(
                (version for version in key_versions if version[0] >= as_of),
                default=None,
            )
        return max(
            (version for version in key_versions if version[0] <= as_of), default=None
        )

    assert collect_sorted_rows(joined_df, "id", "then") == [
        (n, find_version(key, as_of)) for key, as_of, n in probes
    ]


def test_group_limit_is_applied_before_shuffle(spark):
    df = make_skewed_dataframe(spark, 30)
    top_df = top_per_key(df, ["key"], [desc("id")], 2).filter("key = 0")
    latest_df = latest_per_key(df, ["key"], ["at", "id"]).filter("key = 0")
    assert collect_sorted_rows(top_df, "place", "id") == [(1, 27), (2, 24)]
    assert collect_sorted_rows(latest_df, "id") == [(27,)]
    assert "2, Partial" in get_query_plan(top_df) and "1, Partial" in get_query_plan(
        latest_df
    )


def test_totals_are_attached_without_a_join(spark):
    df = spark.range(3)
    totals_df = df.agg(F.sum("id").alias("total"))
    assert collect_sorted_rows(attach_totals(df, totals_df)) == [(0, 3), (1, 3), (2, 3)]
    assert (
        collect_sorted_rows(attach_totals(df, totals_df.limit(0)), "total")
        == [(None,)] * 3
    )
    assert "Join" not in get_query_plan(attach_totals(df, totals_df))


def test_connected_components_of_chain_star_and_random_graphs(spark, as_if_huge):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    degenerate_edges = [(5000, 5000), (None, 1), *edges[:9]]
    labels_df = connected_components(
        spark.createDataFrame(edges + degenerate_edges, "a long, b long")
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    expected = find_reference_components([(a, b) for a, b in edges if a != b])
    assert {frozenset(nodes) for _, nodes in components} == set(expected.values())
    assert sum(len(nodes) for _, nodes in components) == len(expected)
