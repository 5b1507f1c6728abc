"""Test each dashboard chart against a reference SQL query over the facts and dimensions."""

import pytest

from casemart.functions.check_sql import PROCESS_DAYS, STATUSES
from casemart.plans import check_sql
from casemart.reports.dashboard import dashboard_refresh
from casemart.warehouse.layouts import DIM_NEWS
from casemart.warehouse.star import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    get_data_dir,
    query,
    collect_sorted_rows,
    write_source_tables,
)

COMPLAINT_FACTS_SQL = f"({check_sql.COMPLAINT_FACTS})"
NEWS_FACTS_SQL = f"({check_sql.NEWS_FACTS})"
NEWS_SQL = f"({check_sql.NEWS_ROWS})"
ADMINS_SQL = f"({check_sql.ADMIN_ROWS})"


def build_account_label_sql(id_column: str) -> str:
    return f"concat_ws(' ', '#' || {id_column}, trim(name, ' '))"


# Each query selects the label, followed by one column per series.
CHART_QUERIES = {
    "counters": f"SELECT 'all', * FROM ({check_sql.counters('complaints')})",
    "complaints_per_day": "SELECT created_at::DATE, count(*) complaints FROM complaints GROUP BY 1",
    "steps_by_status": f"""SELECT if(lower(status) IN {STATUSES}, lower(status), 'other'),
        count(*) steps FROM complaint_processes GROUP BY 1""",
    "process_days": f"""SELECT coalesce({PROCESS_DAYS}::VARCHAR, 'no duration'),
        count(*) complaints FROM complaints c
        WHERE id IN (SELECT complaint_id FROM ({check_sql.FACT_STEPS})) GROUP BY 1""",
    "top_reporters": f"""SELECT {build_account_label_sql("user_id")}, user_resolved_complaints resolved,
        user_rejected_complaints rejected
        FROM {COMPLAINT_FACTS_SQL} LEFT JOIN ({check_sql.USER_ROWS}) ON id = user_id
        GROUP BY user_id, 1, 2, 3 ORDER BY resolved + rejected DESC, user_id LIMIT 10""",
    "steps_per_admin": f"""SELECT {build_account_label_sql("admin_id")}, count(*) steps
        FROM {COMPLAINT_FACTS_SQL} LEFT JOIN {ADMINS_SQL} ON id = admin_id GROUP BY 1""",
    "news_up_to": f"SELECT last_created_news::VARCHAR, count(*) news FROM {NEWS_FACTS_SQL} GROUP BY 1",
    "most_liked_category": f"""SELECT DISTINCT most_followed_category,
        most_followed_category_likes likes FROM {NEWS_FACTS_SQL}""",
    "least_liked_category": f"""SELECT DISTINCT least_followed_category,
        least_followed_category_likes likes FROM {NEWS_FACTS_SQL}""",
    "categories": f"""SELECT category, count(*) news, coalesce(sum(total_likes), 0) likes
        FROM {NEWS_SQL} GROUP BY 1""",
    "news_per_day": f"SELECT created_at::DATE, count(*) news FROM {NEWS_SQL} GROUP BY 1",
    "news_per_admin": f"""SELECT {build_account_label_sql("admin_id")}, count(*) news
        FROM {NEWS_FACTS_SQL} LEFT JOIN {ADMINS_SQL} ON id = admin_id GROUP BY 1""",
}


@pytest.fixture(scope="module")
def points(spark):
    return dashboard_refresh(spark, get_data_dir("sf0.01")).collect()


def test_dashboard_has_expected_pages_and_charts(points):
    assert {point.page for point in points} == {"complaints", "news"}
    assert {point.chart for point in points} == set(CHART_QUERIES)


@pytest.mark.parametrize("chart", CHART_QUERIES)
def test_chart_matches_reference_sql(points, chart):
    sql = f"""SELECT coalesce(label::VARCHAR, 'unknown'), name, value::DOUBLE
        FROM (UNPIVOT ({CHART_QUERIES[chart]}) chart(label) ON COLUMNS(* EXCLUDE label))"""
    actual = [point[2:] for point in points if point.chart == chart]
    assert_same_rows(actual, query(get_data_dir("sf0.01"), sql))


def test_counts_only_latest_news_version_across_partitions(spark, tmp_path):
    news = [{"id": 1, "category_id": 1, "total_likes": 2}]
    source_dir = write_source_tables(
        tmp_path, news=news, categories=[{"id": 1, "name": "Roads"}]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    dashboard_refresh(spark, source_dir, warehouse_dir=warehouse.root)

    updated_row = (1, "Roads", None, 5, at("2024-06-20 12:00"), at("2024-06-21"), None)
    warehouse.dimension(DIM_NEWS).replace_days(
        spark.createDataFrame([updated_row], DIM_NEWS.schema)
    )
    refreshed_df = dashboard_refresh(spark, source_dir, warehouse_dir=warehouse.root)
    categories_df = refreshed_df.filter("chart = 'categories'")
    assert collect_sorted_rows(categories_df, "series", "value") == [
        ("likes", 5.0),
        ("news", 1.0),
    ]
