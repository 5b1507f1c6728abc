"""Spark session setup and recommended settings for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The streaming jobs never evict complaint state, so it must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "casemart") -> SparkSession:
    """Get or create a session. Settings passed to `spark-submit` override the recommended ones."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in get_missing_recommended_settings(spark).items():
        spark.conf.set(key, value)
    return spark


def get_missing_recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended settings that are not already set on the session."""
    recommended = RECOMMENDED_SETTINGS.items()
    return {
        key: value for key, value in recommended if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
