"""Models outperform naive baselines on a time-based holdout, with no leakage into training."""

import random
import statistics
from datetime import timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from casemart.functions.check_sql import POSTCODE, PROCESS_DAYS
from casemart.learning.categories import classify_by_news_category
from casemart.learning.forecast import forecast_complaint_volume
from casemart.learning.triage import predict_process_time, predict_rejection
from casemart.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    get_data_dir,
    query,
    write_source_tables,
)

DURATIONS_SQL = f"""SELECT c.id AS complaint_id, if({PROCESS_DAYS} >= 0, {PROCESS_DAYS}, NULL)
    AS actual_days FROM complaints c"""
DAILY_COUNTS_SQL = f"""SELECT {POSTCODE} AS postcode, created_at::DATE AS forecast_date, count(*) AS n
    FROM complaints GROUP BY ALL"""

# For each model: its prediction column, and reference SQL for all its other columns.
PREDICTION_CASES = {
    predict_rejection: (
        "p_rejected",
        """SELECT id AS complaint_id,
            CASE lower(status) WHEN 'ditolak' THEN true WHEN 'selesai' THEN false END AS rejected
        FROM complaints WHERE created_at >= '2024-06-01'""",
    ),
    predict_process_time: (
        "predicted_days",
        f"{DURATIONS_SQL} WHERE created_at >= '2024-05-15'",
    ),
    classify_by_news_category: (
        "predicted_category",
        """SELECT 'news' AS source_table, n.id::VARCHAR AS row_id, lower(name) AS known_category
        FROM news n LEFT JOIN categories c ON c.id = category_id
        WHERE created_at >= '2024-06-01' AND regexp_matches(title, '[A-Za-z]')
        UNION ALL
        SELECT 'complaints', id, NULL FROM complaints WHERE regexp_matches(description, '[A-Za-z]')
        """,
    ),
    forecast_complaint_volume: (
        "predicted",
        f"""SELECT postcode, forecast_date, coalesce(n, 0) AS actual
        FROM (
            SELECT DISTINCT postcode, DATE '2024-06-09' + unnest(range(14))::INT AS forecast_date
            FROM ({DAILY_COUNTS_SQL}) d WHERE d.forecast_date < '2024-06-09'
        ) LEFT JOIN ({DAILY_COUNTS_SQL}) USING (postcode, forecast_date)""",
    ),
}


def test_rejected_complaints_score_above_resolved_ones(spark):
    scored_pdf = predict_rejection(spark, get_data_dir("sf0.1")).dropna().toPandas()
    positive_ranks = scored_pdf.p_rejected.rank()[scored_pdf.rejected]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored_pdf) - len(positive_ranks)
    )
    assert roc_auc > 0.72
    assert scored_pdf.p_rejected.between(0, 1).all()


def test_duration_model_outperforms_median_baseline(spark):
    source_dir = get_data_dir("sf0.01")
    training_rows = query(
        source_dir, f"{DURATIONS_SQL} WHERE created_at < '2024-05-15'"
    )
    median = statistics.median(days for _, days in training_rows if days is not None)
    holdout_pdf = predict_process_time(spark, source_dir).dropna().toPandas()
    mae = (holdout_pdf.predicted_days - holdout_pdf.actual_days).abs().mean()
    assert mae < 0.9 * (median - holdout_pdf.actual_days).abs().mean()


def test_classifier_is_accurate_on_holdout_news(spark):
    labeled_pdf = (
        classify_by_news_category(spark, get_data_dir("sf0.01")).dropna().toPandas()
    )
    assert (labeled_pdf.known_category == labeled_pdf.predicted_category).mean() > 0.8


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, scale):
    daily_counts = {
        (postcode, day): n
        for postcode, day, n in query(get_data_dir(scale), DAILY_COUNTS_SQL)
    }
    forecast_pdf = forecast_complaint_volume(spark, get_data_dir(scale)).toPandas()
    baseline = [
        daily_counts.get((postcode, day - timedelta(days=7 if day.day < 16 else 14)), 0)
        for postcode, day in zip(forecast_pdf.postcode, forecast_pdf.forecast_date)
    ]
    total_abs_error = (forecast_pdf.predicted - forecast_pdf.actual).abs().sum()
    assert total_abs_error < (baseline - forecast_pdf.actual).abs().sum()
    assert forecast_pdf.predicted.sum() == pytest.approx(
        forecast_pdf.actual.sum(), rel=0.15
    )


def test_models_run_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert predict_rejection(spark, get_data_dir("sf0.001")).collect()


@pytest.fixture(scope="module")
def rewritten_future(tmp_path_factory) -> str:
    """Copy the sample data, altering outcomes, categories and volumes from 2024-06-09 onward."""
    table_names = ("complaints", "complaint_processes", "news", "categories")
    tables = {
        n: pq.read_table(f"{get_data_dir('sf0.001')}/{n}.parquet").to_pylist()
        for n in table_names
    }
    future_complaints = [
        row for row in tables["complaints"] if row["created_at"] >= at("2024-06-09")
    ]
    future_ids = {row["id"] for row in future_complaints}
    for row in future_complaints:
        row["status"] = "Ditolak"
    for row in tables["complaint_processes"]:
        if row["complaint_id"] in future_ids and row["status"] == "Selesai":
            row["created_at"] += timedelta(days=300)
    for row in tables["news"]:
        if row["created_at"] >= at("2024-06-09"):
            row["category_id"] = 2
    tables["complaints"] += [
        row | {"id": f"{row['id']}-again"} for row in future_complaints
    ]
    return write_source_tables(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize("model", PREDICTION_CASES, ids=lambda model: model.__name__)
class TestEachModel:
    def test_future_outcomes_do_not_leak_into_predictions(
        self, spark, model, rewritten_future
    ):
        prediction_col, _ = PREDICTION_CASES[model]

        def collect_predictions(source_dir: str) -> dict:
            result_df = model(spark, source_dir).drop("known_category")
            prediction_index = result_df.columns.index(prediction_col)
            return {
                row[:prediction_index]: row[prediction_index]
                for row in result_df.collect()
            }

        before = collect_predictions(get_data_dir("sf0.001"))
        after = collect_predictions(rewritten_future)
        assert before and {key: after[key] for key in before} == pytest.approx(
            before, abs=1e-6
        )

    def test_every_edge_case_row_gets_a_prediction(self, spark, model, awkward_dir):
        prediction_col, sql = PREDICTION_CASES[model]
        result_df = model(spark, awkward_dir)
        assert_matches_sql(result_df.drop(prediction_col), awkward_dir, sql)
        for (value,) in result_df.select(prediction_col).collect():
            assert isinstance(value, str) or 0 <= value < 1000

    def test_handles_empty_training_set(self, spark, model, tmp_path):
        prediction_col, sql = PREDICTION_CASES[model]
        source_dir = write_source_tables(
            tmp_path, complaints=[{"id": "a", "description": "text"}]
        )
        result_df = model(spark, source_dir)
        assert_matches_sql(result_df.drop(prediction_col), source_dir, sql)
        assert {value for (value,) in result_df.select(prediction_col).collect()} <= {
            0.5,
            0.0,
            None,
        }

    def test_handles_single_training_row(self, spark, model, tmp_path):
        before_cutoff = {"created_at": at("2024-03-01")}
        source_dir = write_source_tables(
            tmp_path,
            complaints=[
                {"id": "a", "status": "Selesai", **before_cutoff},
                {"id": "b", "description": "x"},
            ],
            complaint_processes=[
                {"id": 1, "complaint_id": "a", "status": "Verifikasi"},
                {"id": 2, "complaint_id": "a", "status": "Selesai"},
            ],
            news=[{"id": 1, "category_id": 1, "title": "y", **before_cutoff}],
            categories=[{"id": 1, "name": ""}],
        )
        predictions = (
            model(spark, source_dir).select(PREDICTION_CASES[model][0]).collect()
        )
        assert predictions and all(
            value == "" or 0 <= value < 1 for (value,) in predictions
        )
