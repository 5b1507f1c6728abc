"""Check the query plan properties that determine how jobs scale to large tables."""

import re

import pytest

from casemart.catalog import find_jobs
from casemart.defaults import RUN_DATE
from casemart.plans.daily import DailyJob
from casemart.quality.profile import source_profile
from casemart.session import settings
from casemart.sources.schemas import OPERATIONAL_SCHEMAS
from casemart.warehouse.layouts import COMPLAINT_FACTS, DIMENSIONS, FACTS
from tests.support import get_data_dir, get_query_plan

REPORTS = {
    name: function
    for name, function in find_jobs().items()
    if function.__module__.startswith(("casemart.reports", "casemart.quality"))
    and not {"output_dir", "warehouse_dir"} & set(function.__annotations__)
}


@pytest.fixture
def daily(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield DailyJob.at(spark, get_data_dir("sf0.001"))


@pytest.mark.parametrize("layout", DIMENSIONS, ids=lambda layout: layout.name)
def test_date_filter_is_pushed_down_to_scan(daily, layout):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)]", get_query_plan(daily.build(layout, RUN_DATE))
    )[1]
    assert (
        "GreaterThanOrEqual(updated_at" in pushed_filters
        and "LessThan(updated_at" in pushed_filters
    )


@pytest.mark.parametrize("layout", FACTS, ids=lambda layout: layout.name)
def test_facts_avoid_free_text_columns_cross_joins_and_python_udfs(daily, layout):
    plan = get_query_plan(daily.build(layout, RUN_DATE))
    assert not re.search("description|address|message|title|email", plan)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_facts_broadcast_only_the_size_checked_admin_lookup(spark, daily):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(daily.build(COMPLAINT_FACTS, RUN_DATE))
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["admin_id"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, name):
    plan = get_query_plan(REPORTS[name](spark, get_data_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_facts_scan_process_log_once_excluding_materialized_summary(daily, as_if_huge):
    assert (
        get_query_plan(daily.build(COMPLAINT_FACTS, RUN_DATE)).count(
            "complaint_processes.parquet"
        )
        == 1
    )


def test_profile_scans_each_column_once_and_aggregates_it_separately(
    spark, awkward_dir
):
    plan = get_query_plan(source_profile(spark, awkward_dir))
    columns = [
        field.simpleString()
        for schema in OPERATIONAL_SCHEMAS.values()
        for field in schema
    ]
    assert "Expand" not in plan
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == sorted(columns)
