"""Forecast each meter's next-day mean power from its own history.

A single linear model is shared by all meters. Its features are rolling medians over a meter's
previous days. The most predictive is the median over the same day type (weekday or weekend).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    row_number,
    shiftright,
    size,
    sort_array,
    transform,
)

from meterlake.functions.clock import is_weekend
from meterlake.schemas import ANALYTICS_DAILY
from meterlake.sources.inputs import read_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 7
MIN_DAYS_TO_HOLD_OUT = 21
# Keeps the sample weight finite for days with near-zero load.
_WEIGHT_FLOOR_KW = 0.05


@dataclass(frozen=True)
class Backtest:
    """Forecasts and mean absolute errors for the held-out days.

    The naive forecast repeats the meter's previous day. No model is trained without held-out days.
    """

    forecasts: DataFrame
    model_path: str | None
    model_error: float | None
    naive_error: float | None


def with_history_features(rollup: DataFrame) -> DataFrame:
    """Add ``features`` computed only from each meter's earlier days, dropping days with none."""
    power = col("avg_power")
    meter_window = Window.partitionBy("meter_id").orderBy("reading_day")
    day_type_window = meter_window.partitionBy(
        "meter_id", is_weekend(col("reading_day"))
    )
    full_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sorted_lags(window: WindowSpec, num_days: int) -> Column:
        return sort_array(collect_list(power).over(window.rowsBetween(-num_days, -1)))

    def median(name: str) -> Column:
        middle_values = (
            get(name, shiftright(size(name) - offset, 1)) for offset in (0, 1)
        )
        return sum(middle_values) / 2

    daily_history = rollup.select(
        "meter_id",
        "reading_day",
        power.alias("actual_power"),
        lag(power).over(meter_window).alias("naive_power"),
        count("*").over(full_window).alias("day_count"),
        row_number().over(meter_window).alias("day_no"),
        sorted_lags(meter_window, 5).alias("last_days"),
        sorted_lags(meter_window, 14).alias("last_weeks"),
        sorted_lags(day_type_window, 8).alias("last_of_kind"),
    ).withColumn("usual", median("last_weeks"))
    features = array(
        median("last_days"), "usual", coalesce(median("last_of_kind"), "usual")
    )
    is_held_out = (col("day_count") >= MIN_DAYS_TO_HOLD_OUT) & (
        col("day_no") > col("day_count") - HELD_OUT_DAYS
    )
    days_with_history = daily_history.filter(col("naive_power").isNotNull())
    return days_with_history.select(
        "meter_id",
        "reading_day",
        "actual_power",
        "naive_power",
        features.alias("history"),
        array_to_vector(features).alias("features"),
        is_held_out.alias("is_held_out"),
    )


def backtest_forecast(lake: Lake, rollup: DataFrame) -> Backtest:
    """Train and save the model, holding out each meter's last seven days for evaluation."""
    actual = col("actual_power")
    # Weight errors relative to each day's magnitude so that outliers cannot dominate the fit.
    scale = F.abs(actual) + array_max(transform("history", F.abs)) + _WEIGHT_FLOOR_KW
    estimator = LinearRegression(
        labelCol="actual_power",
        predictionCol="forecast_power",
        weightCol="weight",
        regParam=1e-4,
        solver="normal",
    )
    metrics, model_path = Observation(), None

    with cached(with_history_features(rollup)) as daily_features:
        held_out = daily_features.filter("is_held_out")
        if held_out.isEmpty():
            predictions = held_out.withColumn("forecast_power", col("naive_power"))
        else:
            training = daily_features.filter(
                ~col("is_held_out") & (scale < float("inf"))
            )
            model = estimator.fit(training.withColumn("weight", scale**-2))
            model_path = lake.output_path("models", "next_day_forecast")
            model.save(model_path)
            predictions = model.transform(held_out)
        forecasts = predictions.drop("history", "features", "is_held_out").observe(
            metrics,
            avg(F.abs(col("forecast_power") - actual)).alias("model_error"),
            avg(F.abs(col("naive_power") - actual)).alias("naive_error"),
        )
        forecasts = lake.save_report("next_day_forecast", forecasts)

    log.info("mean absolute errors in kW on the held-out days: %s", metrics.get)
    return Backtest(forecasts, model_path, **metrics.get)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model and naive forecasts for each meter's last seven days."""
    rollup = read_input(spark, data_dir, ANALYTICS_DAILY)
    return backtest_forecast(Lake.scratch(spark), rollup).forecasts
