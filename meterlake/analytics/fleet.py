"""Fleet-wide analytics: total load, peak contributions and active meter counts."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    min_by,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from meterlake.days import DATA_WINDOW
from meterlake.functions.clock import timestamp_literal, month_start, week_start
from meterlake.functions.exact import mean_sort_key, sum_millionths
from meterlake.functions.readings import (
    hour_of_day,
    is_zero_filled,
    reading_day,
    samples,
)
from meterlake.schemas import METERS, POWER, READING_MESSAGES, READINGS
from meterlake.sources.inputs import read_input

TOP_N = 10
# Fleet loads within this tolerance of the daily maximum are treated as ties.
PEAK_TOLERANCE_KW = 1e-6
POWER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Sketches are exact up to 2**14 distinct values and have a 0.8% standard error beyond that.
SKETCH_LG_K = 14
HOT_KEY_PERCENT = 1


def compute_hourly_loads(readings: DataFrame) -> DataFrame:
    """Compute mean power per meter and clock hour, so reporting frequency doesn't bias totals."""
    grouped = readings.groupBy("meter_id", reading_day(), hour_of_day())
    return grouped.agg(avg(POWER).alias("meter_kw"))


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total fleet load for every hour of the data window, including hours with no data."""
    loads = (
        compute_hourly_loads(read_input(spark, data_dir, READINGS, DATA_WINDOW))
        .groupBy("reading_day", "hour_of_day")
        .agg(
            count("*").alias("meter_count"),
            F.sum("meter_kw").alias("total_kw"),
            F.max("meter_kw").alias("max_meter_kw"),
        )
    )
    day_count = (DATA_WINDOW.last - DATA_WINDOW.first).days + 1
    start_ts = timestamp_literal(datetime.combine(DATA_WINDOW.first, time.min))
    hour_spine = (
        spark.range(day_count * 24, numPartitions=1)
        .select((start_ts + expr("INTERVAL 1 HOUR") * col("id")).alias("reading_ts"))
        .select(col("reading_ts").alias("hour_start"), reading_day(), hour_of_day())
    )
    curve = hour_spine.join(loads, ["reading_day", "hour_of_day"], "left").fillna(
        0, "meter_count"
    )
    return curve.select("hour_start", "meter_count", "total_kw", "max_meter_kw")


def coincident_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's daily peak hour, with each meter's load share and its own daily peak."""
    loads = compute_hourly_loads(read_input(spark, data_dir, READINGS, DATA_WINDOW))
    meter_kw = col("meter_kw")
    fleet_kw = col("fleet_kw")
    peaks = (
        loads.groupBy("reading_day", "hour_of_day")
        .agg(F.sum(meter_kw).alias("fleet_kw"))
        .withColumn("highest", F.max(fleet_kw).over(Window.partitionBy("reading_day")))
        .filter(fleet_kw >= col("highest") - PEAK_TOLERANCE_KW)
        .groupBy("reading_day")
        .agg(
            F.min("hour_of_day").alias("peak_hour"),
            min_by(fleet_kw, "hour_of_day").alias("fleet_kw"),
        )
    )
    coincident_kw = when(col("hour_of_day") == col("peak_hour"), meter_kw)
    return (
        # Safe to broadcast: one row per day of the data window.
        loads.join(broadcast(peaks), "reading_day", "left")
        .groupBy("reading_day", "meter_id", "peak_hour", "fleet_kw")
        .agg(
            F.max(coincident_kw).alias("meter_kw"), F.max(meter_kw).alias("own_peak_kw")
        )
        .filter(meter_kw.isNotNull())
        .select(
            "reading_day",
            "meter_id",
            "peak_hour",
            "meter_kw",
            "fleet_kw",
            when(fleet_kw > 0, meter_kw / fleet_kw).alias("load_share"),
            "own_peak_kw",
        )
    )


def top_consumers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten registered meters by mean power for each month.

    Spark pushes the rank limit down into each task before shuffling by month.
    """
    monthly_stats = (
        read_input(spark, data_dir, READINGS, DATA_WINDOW)
        .groupBy("meter_id", month_start(reading_day()).alias("month_start"))
        .agg(
            avg(POWER).alias("avg_power"),
            samples(),
            mean_sort_key(sum_millionths(POWER), count("*")).alias("rank"),
        )
        .join(read_input(spark, data_dir, METERS), "meter_id")
    )
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("rank"), "meter_id")
    )
    top_n = monthly_stats.withColumn("place", rank).filter(col("place") <= TOP_N)
    return top_n.select(
        "month_start", "place", "meter_id", "meter_name", "avg_power", "samples"
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the fleet's measured power for each hour of day."""
    estimates = percentile_approx(
        POWER, list(POWER_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_input(spark, data_dir, READINGS)
        .filter(~is_zero_filled())
        .groupBy(hour_of_day())
        .agg(
            samples(),
            *[estimates[i].alias(name) for i, name in enumerate(POWER_QUANTILES)],
        )
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters reporting per day, week and month.

    Builds one theta sketch per day and merges them for longer periods. A sketch depends only on
    the set of meters, so row order and duplicates don't affect it.
    """
    daily_sketches = (
        read_input(spark, data_dir, READINGS)
        .groupBy(reading_day())
        .agg(samples(), theta_sketch_agg("meter_id", SKETCH_LG_K).alias("meters"))
    )
    day = col("reading_day")
    period_starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    meter_count = theta_sketch_estimate(theta_union_agg("meters", SKETCH_LG_K))
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(["samples", "meters"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.sum("samples").alias("samples"), meter_count.alias("active_meters"))
    )


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that account for at least 1% of the topic's keyed messages.

    Partial aggregation before the shuffle makes exact counts cheap.
    """
    messages = read_input(spark, data_dir, READING_MESSAGES)
    keyed_messages = messages.filter(col("msg_key").isNotNull())
    return (
        keyed_messages.groupBy("msg_key")
        .agg(count("*").alias("estimated_count"))
        .withColumn("total_messages", keyed_messages.agg(count("*")).scalar())
        .filter(col("estimated_count") * 100 >= col("total_messages") * HOT_KEY_PERCENT)
    )
