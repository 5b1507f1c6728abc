"""Check where intermediate results are materialized and how concurrent actions handle failures."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from casemart.runtime import materialize, run_concurrently, get_shared_dir


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_configured_checkpoint_dir():
    assert get_shared_dir(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    spark = session("local[2]", None)
    get_shared_dir(spark)
    assert Path(*spark.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_materialized_result_is_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(5).selectExpr("uuid() AS drawn"))
    assert sorted(materialized_df.collect()) == sorted(materialized_df.collect())
    assert materialized_df.inputFiles() and all(
        get_shared_dir(spark) in path for path in materialized_df.inputFiles()
    )


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: row_counts.append(spark.range(6 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(row_counts) == [3, 6]
