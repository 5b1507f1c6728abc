"""Compare each job expressible in SQL with the reference query in its package's `check_sql` module."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from casemart.catalog import find_jobs
from casemart.session import settings
from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_data_dir, run_ahead

JOBS = find_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__.rpartition('.')[0]}.check_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    sources = {
        "sample": (get_data_dir("sf0.01"), {}),
        "odd_and_hot": (awkward_dir, LARGE_DATA_CONF),
    }

    def assert_job_matches_sql(name: str, source: str) -> None:
        session, (source_dir, conf) = spark.newSession(), sources[source]
        with settings(session, conf):
            assert_matches_sql(
                JOBS[name](session, source_dir), source_dir, get_reference_sql(name)
            )

    with run_ahead(request, assert_job_matches_sql) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("source", ["sample", "odd_and_hot"])
def test_job_matches_reference_sql(request, comparisons, name, source):
    comparisons[request.node.name].result()
