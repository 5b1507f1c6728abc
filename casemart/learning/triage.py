"""Predict the outcomes of new complaints with models trained only on earlier complaints."""

import json
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    expm1,
    from_json,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from casemart.catalog import job
from casemart.defaults import DURATION_TRAINING_END, TRAINING_END
from casemart.functions.times import in_date_range
from casemart.functions.vocabulary import CLOSED_STATUSES, REJECTED, has_status
from casemart.learning.features import intake_terms, term_indices, vectorizer
from casemart.plans.status_log import compute_milestones, process_days
from casemart.runtime import cached
from casemart.sources.tables import keyed, read_table, read_tables

# Train until convergence at this tolerance, with effectively no iteration limit.
FIT_OPTIONS = {"tol": 1e-5, "maxIter": 2**31 - 1, "standardization": False}

# Digits beyond this precision are nondeterministic, as they depend on task completion order.
DECIMALS = 6

# The L2 penalty, expressed in rows: a term needs about this many examples to overcome shrinkage.
REJECTION_PRIOR = 8.0
DURATION_PRIOR = 15.0


@job
def predict_rejection(
    spark: SparkSession, source_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict each new complaint's rejection probability with logistic regression on its terms.

    `rejected` holds the actual outcome, where known, for evaluating the predictions.
    """
    complaints = keyed(
        read_table(spark, source_dir, "complaints"),
        "complaint_id",
        "created_at",
        intake_terms().alias("terms"),
        when(has_status(*CLOSED_STATUSES), has_status(REJECTED)).alias("rejected"),
    )
    is_new = in_date_range("created_at", training_end)
    labelled_df = complaints.filter(~is_new & isnotnull("rejected"))
    with cached(
        labelled_df.select("terms", col("rejected").cast("double").alias("label"))
    ) as train_df:
        n_train, n_rejected = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if 0 < n_rejected < n_train:
            estimator = LogisticRegression(
                regParam=REJECTION_PRIOR / n_train, **FIT_OPTIONS
            )
            scored_df, probability = _fit_and_score(
                complaints, train_df, estimator
            ), 1 / (1 + exp(-col("score")))
        else:
            scored_df, probability = complaints, lit((n_rejected + 1) / (n_train + 2))
    p_rejected = F.round(probability, DECIMALS).alias("p_rejected")
    return scored_df.filter(is_new).select("complaint_id", p_rejected, "rejected")


@job
def predict_process_time(
    spark: SparkSession, source_dir: str, training_end: date = DURATION_TRAINING_END
) -> DataFrame:
    """Predict the days from verification to closing for each new complaint.

    Durations are long-tailed. Ridge regression on the log duration predicts the typical wait
    rather than the mean, which is more useful to the reporter.
    """
    complaints, steps = read_tables(
        spark, source_dir, "complaints", "complaint_processes"
    )
    durations = compute_milestones(steps).select(
        "complaint_id", process_days().alias("actual_days")
    )
    intake_df = keyed(
        complaints, "complaint_id", "description", "address", "type", "created_at"
    )
    dataset = intake_df.join(
        durations.filter("actual_days >= 0"), "complaint_id", "left"
    )
    dataset = dataset.withColumn("terms", intake_terms())

    is_new = in_date_range("created_at", training_end)
    labelled_df = dataset.filter(~is_new & isnotnull("actual_days"))
    with cached(
        labelled_df.select("terms", log1p("actual_days").alias("label"))
    ) as train_df:
        if n_train := train_df.count():
            estimator = LinearRegression(
                regParam=DURATION_PRIOR / n_train, **FIT_OPTIONS
            )
            estimator.setSolver("l-bfgs")
            scored_df, days = _fit_and_score(dataset, train_df, estimator), greatest(
                expm1("score"), lit(0.0)
            )
        else:
            scored_df, days = dataset, lit(0.0)
    predicted_days = F.round(days, DECIMALS).alias("predicted_days")
    return scored_df.filter(is_new).select(
        "complaint_id", predicted_days, "actual_days"
    )


def _fit_and_score(
    df: DataFrame, train_df: DataFrame, estimator: Estimator
) -> DataFrame:
    """Fit a linear model on `train_df` and add `score` to `df`: the intercept plus term weights.

    The model's own `transform` serializes its training summary, including the SparkSession, into
    every task, which fails if the session has ever used an `Observation`.
    """
    vectorizer_model, model = (
        Pipeline(stages=[vectorizer(), estimator]).fit(train_df).stages
    )
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    active_indices = term_indices()
    score = aggregate(
        active_indices, lit(model.intercept), lambda acc, i: acc + weights[i]
    )
    return vectorizer_model.transform(df).withColumn("score", score)
