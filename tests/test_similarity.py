"""Check similarity search shuffle size, and that partitioning and batching do not affect results."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from casemart.operators import minhash_orders
from casemart.operators.joins import BROADCAST_LIMIT_SETTING
from casemart.operators.similarity import most_similar
from casemart.runtime import materialize
from casemart.session import settings
from tests.support import collect_sorted_rows


def make_overlapping_token_sets(spark, num_sets: int, probes: int) -> DataFrame:
    """Build sets of 20 common tokens plus 6 of 30 others, marking the first `probes` as probes."""
    rng = random.Random(3)
    tokens = [rng.getrandbits(64) - 2**63 for _ in range(50)]
    columns = {
        "set_id": [f"s{n}" for n in range(num_sets)],
        "is_probe": [n < probes for n in range(num_sets)],
        "tokens": [
            sorted(tokens[:20] + rng.sample(tokens[20:], 6)) for _ in range(num_sets)
        ],
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def measure_shuffle_bytes(spark, action: Callable) -> int:
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files() -> set[str]:
        return {
            str(path)
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    action()
    # Java's File.length() returns 0 if Spark has cleaned up the file since it was listed.
    return sum(
        spark._jvm.java.io.File(path).length()
        for path in list_shuffle_files() - files_before
    )


def test_full_search_shuffles_under_one_kilobyte_per_set(spark):
    sets_df = make_overlapping_token_sets(spark, 10_000, probes=500)
    assert (
        measure_shuffle_bytes(spark, lambda: most_similar(sets_df, 0.7, 3))
        < 1000 * 10_000
    )


def test_pass_with_few_probes_prunes_most_targets_before_shuffle(spark):
    sketches_df = minhash_orders.build_set_sketches(
        make_overlapping_token_sets(spark, 10_000, probes=10)
    )
    input_dfs = sketches_df.filter("is_probe"), sketches_df.filter("NOT is_probe")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: minhash_orders.find_neighbour_candidates(*input_dfs, 0.7, 16, 0)
    )
    assert shuffle_bytes < minhash_orders.ORDERS_PER_PASS * 10_000


def test_neighbours_do_not_depend_on_partitioning_or_batching(spark, monkeypatch):
    sketches_df = minhash_orders.build_set_sketches(
        make_overlapping_token_sets(spark, 3000, probes=200)
    )
    input_dfs = sketches_df.filter("is_probe"), sketches_df.filter("NOT is_probe")

    def collect_neighbours(broadcast_limit: int) -> list[tuple]:
        with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
            return collect_sorted_rows(
                minhash_orders.find_neighbour_candidates(*input_dfs, 0.7, 4, 0)
            )

    baseline = collect_neighbours(-1)
    assert len(baseline) == 200 and all(candidates for _, candidates, _ in baseline)

    monkeypatch.setattr(minhash_orders, "SLAB_BYTES", 1)
    monkeypatch.setattr(minhash_orders, "RANGE_BYTES", 8000)
    monkeypatch.setattr(minhash_orders, "SETS_PER_BLOCK", 500)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 250}):
        assert collect_neighbours(-1) == baseline
        assert collect_neighbours(2**30) == baseline
