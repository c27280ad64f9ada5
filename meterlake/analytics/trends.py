"""Daily, weekly and monthly consumption trends, computed from the daily rollup only.

The rollup has one row per meter and day, so the length of a meter's series is bounded by the
number of calendar days, regardless of reading volume.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    left,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
)

from meterlake.functions.clock import month_start, week_start
from meterlake.functions.readings import merged_rollup_aggs, weighted_avg_power
from meterlake.schemas import ANALYTICS_DAILY
from meterlake.sources.inputs import read_input

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
MIN_BASELINE_STD = 1e-6
UNUSUAL_Z_SCORE = 3

MIN_SEGMENT_DAYS = 7
# A split must reduce a segment's squared error by more than both this ratio and this amount.
MIN_SPLIT_GAIN_RATIO = 0.3
MIN_SPLIT_GAIN = 1e-6
SPLIT_TOLERANCE = 1e-9

LEVEL_WEIGHT = 0.3
TREND_WEIGHT = 0.1


def rollup_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by meter and month, with subtotals for the ``fleet`` and for ``all`` time."""
    return (
        read_input(spark, data_dir, ANALYTICS_DAILY)
        .withColumn("month", month_start(col("reading_day")))
        .cube("meter_id", "month")
        .agg(count("*").alias("meter_days"), *merged_rollup_aggs())
        .withColumns(
            {
                "meter_id": coalesce(col("meter_id").cast("string"), lit("fleet")),
                "month": coalesce(
                    left(col("month").cast("string"), lit(7)), lit("all")
                ),
            }
        )
        .withColumnsRenamed({"meter_id": "meter_label", "month": "period_label"})
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's weekly mean power with the previous calendar week."""
    weekly_df = (
        read_input(spark, data_dir, ANALYTICS_DAILY)
        .groupBy("meter_id", week_start(col("reading_day")).alias("week_start"))
        .agg(count("*").cast("int").alias("day_count"), weighted_avg_power())
    )
    meter_window = Window.partitionBy("meter_id").orderBy(unix_date("week_start"))
    prev_week_window = meter_window.rangeBetween(-7, -7)
    lagged_df = weekly_df.withColumn(
        "previous_power", F.max("avg_power").over(prev_week_window)
    )
    return lagged_df.withColumn(
        "power_ratio", try_divide("avg_power", "previous_power")
    )


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier days per meter by z-score against a trailing four-week baseline."""
    meter_window = Window.partitionBy("meter_id").orderBy(unix_date("reading_day"))
    baseline_window = meter_window.rangeBetween(-BASELINE_DAYS, -1)
    baseline_df = read_input(spark, data_dir, ANALYTICS_DAILY).select(
        "meter_id",
        "reading_day",
        "avg_power",
        count("*").over(baseline_window).cast("int").alias("baseline_days"),
        avg("avg_power").over(baseline_window).alias("baseline_mean"),
        stddev_samp("avg_power").over(baseline_window).alias("baseline_std"),
    )
    z_score = try_divide(col("avg_power") - col("baseline_mean"), col("baseline_std"))
    return baseline_df.withColumn("z_score", z_score).filter(
        (col("baseline_days") >= MIN_BASELINE_DAYS)
        & (col("baseline_std") > MIN_BASELINE_STD)
        & (F.abs("z_score") > UNUSUAL_Z_SCORE)
    )


def find_best_split(values: np.ndarray) -> int | None:
    """Return the split index that minimizes squared error, or None if no split qualifies."""
    sizes = np.arange(MIN_SEGMENT_DAYS, len(values) - MIN_SEGMENT_DAYS + 1)
    if not len(sizes):
        return None
    centred = values - values.mean()
    gains = (
        np.cumsum(centred)[sizes - 1] ** 2
        * len(values)
        / (sizes * (len(values) - sizes))
    )
    best_idx = np.argmax(gains >= gains.max() - SPLIT_TOLERANCE)
    should_split = gains[best_idx] > max(
        MIN_SPLIT_GAIN_RATIO * (centred @ centred), MIN_SPLIT_GAIN
    )
    return int(sizes[best_idx]) if should_split else None


def find_segment_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each value's segment, using binary segmentation."""
    starts = np.zeros(len(values), dtype=np.int32)
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        if split := find_best_split(values[start:end]):
            starts[start + split : end] = start + split
            pending += [(start, start + split), (start + split, end)]
    return starts


def load_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each meter's load at change points, such as house moves, new appliances or faults."""

    @arrow_udf("array<int>")
    def assign_segments(histories: pa.Array) -> pa.Array:
        segment_starts = [
            find_segment_starts(history.values.to_numpy()) for history in histories
        ]
        return pa.array(segment_starts, pa.list_(pa.int32()))

    history = sort_array(collect_list(struct("reading_day", "avg_power"))).alias("day")
    return (
        read_input(spark, data_dir, ANALYTICS_DAILY)
        .groupBy("meter_id")
        .agg(history)
        .withColumn("segment", assign_segments("day.avg_power"))
        .select("meter_id", inline(arrays_zip("day", "segment")))
        .groupBy("meter_id", "segment")
        .agg(
            F.min("day.reading_day").alias("first_day"),
            F.max("day.reading_day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            avg("day.avg_power").alias("mean_power"),
        )
        .drop("segment")
    )


def _holt_smooth(series: pa.Array) -> pa.Array:
    """Apply Holt's linear smoothing to each daily power series, vectorized across meters."""
    power = series.flatten().to_numpy()
    offsets = series.offsets.to_numpy()
    offsets = offsets - offsets[0]
    starts, lengths = offsets[:-1], np.diff(offsets)
    level = power.copy()
    trend = np.zeros_like(power)
    expected = np.zeros_like(power)
    for step in range(1, lengths.max(initial=0)):
        idx = starts[lengths > step] + step
        expected[idx] = level[idx - 1] + trend[idx - 1]
        level[idx] = expected[idx] + LEVEL_WEIGHT * (power[idx] - expected[idx])
        trend[idx] = trend[idx - 1] + TREND_WEIGHT * (
            level[idx] - level[idx - 1] - trend[idx - 1]
        )
    is_first = np.isin(np.arange(len(power)), starts)
    columns = [
        pa.array(expected, mask=is_first),
        pa.array(level),
        pa.array(level + trend),
    ]
    smoothed = pa.StructArray.from_arrays(
        columns, ["expected_kw", "level_kw", "next_kw"]
    )
    return pa.ListArray.from_arrays(offsets, smoothed)


def smoothed_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's smoothed daily power, with a forecast for its next recorded day."""
    return_type = "array<struct<expected_kw double, level_kw double, next_kw double>>"
    history = sort_array(collect_list(struct("reading_day", "avg_power"))).alias("day")
    return (
        read_input(spark, data_dir, ANALYTICS_DAILY)
        .groupBy("meter_id")
        .agg(history)
        .withColumn("step", arrow_udf(_holt_smooth, return_type)("day.avg_power"))
        .select("meter_id", inline(arrays_zip("day", "step")))
        .select("meter_id", "day.reading_day", "step.*")
    )
