"""Detect water heater or air conditioning use from whole-house readings.

The model is a lookup table of the heater-on rate per power band and hour of day. Sparse cells are
smoothed towards their band's rate, and sparse bands towards the overall rate. Training is a single
aggregation, and the model size is independent of the data volume.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from meterlake.days import DayRange
from meterlake.functions.readings import (
    APPLIANCE_ON_WH,
    hour_of_day,
    is_zero_filled,
    samples,
)
from meterlake.schemas import POWER, READINGS, SUB_METERS
from meterlake.sources.inputs import read_input
from meterlake.sources.lake import Lake

log = logging.getLogger(__name__)

TRAINING_DAYS = DayRange(date(2007, 1, 1), date(2007, 5, 31))
TEST_DAYS = DayRange(date(2007, 6, 1), date(2007, 6, 30))
BAND_KW = 0.1
BANDS = 80
# Weight of the smoothing prior, as a pseudo-count of readings.
PRIOR_READINGS = 10
_CELL_KEYS = ["band", "hour_of_day"]


@dataclass(frozen=True)
class HeaterModel:
    """``on_probability`` per band and hour, as saved at ``path``, and the training base rate."""

    cells: DataFrame
    path: str
    training_share: float

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``on_probability`` using only each reading's power and hour of day."""
        binned = readings.select("*", _power_band(), hour_of_day())
        # Small enough to broadcast: one row per band and hour of day.
        cells = broadcast(self.cells.select(*_CELL_KEYS, "on_probability"))
        return binned.join(cells, _CELL_KEYS, "left").drop(*_CELL_KEYS)


@dataclass(frozen=True)
class EvaluationMetrics:
    """ROC AUC, and the mean squared errors of the model and of a constant baseline."""

    area_under_roc: float
    squared_error: float
    constant_squared_error: float


def _power_band() -> Column:
    band = floor(col(POWER) / BAND_KW)
    return greatest(lit(0), least(band, lit(BANDS - 1))).alias("band")


def with_label(readings: DataFrame) -> DataFrame:
    """Drop zero-filled readings and add the ``heater_on`` label from the sub-meter."""
    is_on = col(SUB_METERS["water_heater_ac"]) >= APPLIANCE_ON_WH
    return readings.filter(~is_zero_filled()).withColumn("heater_on", is_on)


def train_heater_model(lake: Lake, labelled: DataFrame) -> HeaterModel:
    """Train the model on labelled readings and save it."""
    counts = labelled.groupBy(_power_band(), hour_of_day()).agg(
        samples(), count_if("heater_on").alias("on")
    )
    grid = lake.spark.range(BANDS, numPartitions=1).select(
        col("id").alias("band"), explode(sequence(lit(0), lit(23))).alias("hour_of_day")
    )

    def smooth(prior: Column | float, on_count: Column, sample_count: Column) -> Column:
        return (on_count + prior * PRIOR_READINGS) / (sample_count + PRIOR_READINGS)

    by_band = Window.partitionBy("band")
    base_rate = counts.agg(coalesce(F.sum("on") / F.sum("samples"), lit(0.5))).scalar()
    band_rate = smooth(
        col("share"), F.sum("on").over(by_band), F.sum("samples").over(by_band)
    )
    metrics = Observation()
    cells = (
        grid.join(counts, _CELL_KEYS, "left")
        .fillna(0)
        .withColumn("share", base_rate)
        .withColumn("on_probability", smooth(band_rate, col("on"), col("samples")))
        .observe(metrics, F.max("share").alias("share"))
    )
    path = lake.output_path("models", "heater_disaggregation")
    return HeaterModel(lake.save(path, cells), path, metrics.get["share"])


def evaluate_predictions(
    predictions: DataFrame, base_rate: float
) -> EvaluationMetrics | None:
    """Compute evaluation metrics, or return None unless both classes are present."""
    is_on = col("heater_on")
    # Safe to collect: there is at most one distinct probability per model cell.
    counts = predictions.groupBy("on_probability").agg(
        count_if(is_on), count_if(~is_on)
    )
    rows = counts.collect()
    probability, pos, neg = np.array(sorted(rows)).reshape(-1, 3).T
    if not (pos.sum() and neg.sum()):
        return None

    def brier_score(prediction: np.ndarray | float) -> float:
        return float(
            (pos * (1 - prediction) ** 2 + neg * prediction**2).sum()
            / (pos + neg).sum()
        )

    auc = (pos * (np.cumsum(neg) - neg / 2)).sum() / (pos.sum() * neg.sum())
    return EvaluationMetrics(
        float(auc), brier_score(probability), brier_score(base_rate)
    )


def heater_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the heater-on probability per reading in the last month, training on prior months."""
    training = with_label(read_input(spark, data_dir, READINGS, TRAINING_DAYS))
    model = train_heater_model(Lake.scratch(spark), training)
    predictions = model.predict(
        with_label(read_input(spark, data_dir, READINGS, TEST_DAYS))
    )
    log.info(
        "heater model %s on unseen days: %s",
        model.path,
        evaluate_predictions(predictions, model.training_share),
    )
    return predictions.select("reading_id", "meter_id", "heater_on", "on_probability")
