"""Forecast the number of new complaints per area and day."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    zeroifnull,
)

from casemart.catalog import job
from casemart.defaults import FORECAST_START
from casemart.functions.vocabulary import postcode
from casemart.operators.joins import attach_totals
from casemart.runtime import materialize
from casemart.sources.tables import read_table

HALF_LIFE_DAYS = 42

# Regularize the slope, which mostly reflects weekly seasonality when the history is short.
# With this many days of history, the slope is shrunk by about half.
SLOPE_PRIOR_DAYS = 21


@job
def forecast_complaint_volume(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FORECAST_START,
    days: int = 14,
    burst_factor: float = 1.6,
    burst_deviations: float = 3.0,
) -> DataFrame:
    """Forecast daily complaints per area from `first_day` onward, using only earlier complaints.

    Most areas are too small to estimate their own trend or weekly seasonality, so the overall total
    is forecast and allocated by each area's recent share. `actual` is included for evaluation.

    Spikes from incidents are not expected to recur, so an area's daily count is capped at
    `burst_factor` times the mean of the surrounding 14 days, plus `burst_deviations` Poisson
    standard deviations. Set `burst_deviations` to infinity to disable the cap.
    """
    complaints = read_table(spark, source_dir, "complaints")
    offset = datediff("created_at", lit(first_day)).alias("offset")
    counts = materialize(
        complaints.groupBy(postcode().alias("postcode"), offset).count()
    )
    history = _cap_outliers(counts.filter("offset < 0"), burst_factor, burst_deviations)

    totals = dict(history.groupBy("offset").agg(F.sum("usual")).collect())
    expected = lit(_forecast_daily_totals(totals, days))
    decay = F.pow(lit(2.0), col("offset") / HALF_LIFE_DAYS)
    areas = history.groupBy("postcode").agg(F.sum(col("usual") * decay).alias("weight"))
    forecast = attach_totals(
        areas, areas.agg(F.sum("weight").alias("all_weight"))
    ).select(
        "postcode",
        zeroifnull(try_divide("weight", "all_weight")).alias("share"),
        posexplode(expected).alias("offset", "expected"),
    )
    return forecast.join(
        counts.filter("offset >= 0"), ["postcode", "offset"], "left"
    ).select(
        "postcode",
        date_add(lit(first_day), "offset").alias("forecast_date"),
        (col("share") * col("expected")).alias("predicted"),
        zeroifnull("count").alias("actual"),
    )


def _cap_outliers(counts: DataFrame, factor: float, deviations: float) -> DataFrame:
    """Add `usual`: the count, capped at a plausible weekday peak given the surrounding 14 days."""
    window = Window.partitionBy("postcode").orderBy("offset").rangeBetween(-7, 7)
    surrounding_days = 7 + least(lit(7), -1 - col("offset"))
    rolling_mean = (F.sum("count").over(window) - col("count")) / surrounding_days
    upper_bound = factor * rolling_mean + deviations * sqrt(rolling_mean + 1)
    return counts.withColumn("usual", least("count", upper_bound))


def _forecast_daily_totals(totals: dict[int, float], days: int) -> list[float]:
    """Forecast daily totals using a linear trend with multiplicative day-of-week seasonality."""
    if not totals:
        return [0.0] * days
    past = np.arange(min(totals), 0)
    future = np.arange(days)
    observed = np.array([totals.get(offset, 0.0) for offset in past])
    weights = 2.0 ** (past / HALF_LIFE_DAYS)
    x_mean = np.average(past, weights=weights)
    y_mean = np.average(observed, weights=weights)
    denominator = weights @ (past - x_mean) ** 2 + SLOPE_PRIOR_DAYS**3 / 12
    slope = weights @ ((past - x_mean) * observed) / denominator
    trend = np.poly1d([slope, y_mean - slope * x_mean])

    def smoothed_weekday_sums(values: np.ndarray) -> np.ndarray:
        return 1 + np.bincount(past % 7, values * weights, minlength=7)

    seasonal_factors = smoothed_weekday_sums(observed) / smoothed_weekday_sums(
        trend(past).clip(0)
    )
    return (trend(future).clip(0) * seasonal_factors[future % 7]).tolist()
