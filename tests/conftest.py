import pytest
from pyspark.sql import SparkSession

from casemart.session import settings
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with daylight saving, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))
