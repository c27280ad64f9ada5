"""Data quality checks for implausible values, outages, missing values and invalid dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    min_by,
    minute,
    sequence,
    struct,
    try_divide,
    when,
)

from meterlake.days import DATA_WINDOW
from meterlake.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from meterlake.functions.dates import (
    combine_date_time,
    is_invalid_date,
    is_valid_time,
    iso_date,
)
from meterlake.functions.readings import (
    hour_of_day,
    is_zero_filled,
    reading_day,
    samples,
    sub_meters_exceed_total,
)
from meterlake.functions.text import trimmed
from meterlake.operators.joins import lookup_join
from meterlake.operators.ordered import (
    OrderedGroups,
    max_before,
    nearest_after,
    nearest_before,
)
from meterlake.schemas import (
    ANALYSIS_REQUESTS,
    CONSUMPTION,
    POWER,
    READINGS,
    RECORD_MEASURES,
    REPLAY_REQUESTS,
)
from meterlake.sources.inputs import read_input


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per meter that are well-formed but implausible, or arrived out of order."""
    readings = read_input(spark, data_dir, READINGS)
    quality_flags = {
        "outside_window": ~DATA_WINDOW.holds_time(),
        "zero_filled": is_zero_filled(),
        "negative_power": col(POWER) < 0,
        "submeters_exceed": sub_meters_exceed_total(),
    }
    by_arrival = OrderedGroups.of(readings, ["meter_id"], ["reading_id"])
    return (
        by_arrival.running(
            readings.withColumns(quality_flags),
            previous_ts=nearest_before(col("reading_ts")),
        )
        .groupBy("meter_id")
        .agg(
            samples(),
            *[count_if(name).alias(name) for name in quality_flags],
            count_if(col("reading_ts") < col("previous_ts")).alias("out_of_order"),
        )
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps of at least twice a meter's most frequent interval between readings."""
    timestamps = read_input(spark, data_dir, READINGS, DATA_WINDOW).select(
        "meter_id", "reading_id", to_micros("reading_ts").alias("at")
    )
    ts_micros = col("at")
    interval = col("pause")
    expected_interval = col("step")
    intervals = (
        OrderedGroups.of(timestamps, ["meter_id"], ["at", "reading_id"])
        .running(timestamps, previous=max_before(ts_micros))
        .withColumn("pause", ts_micros - col("previous"))
        .filter(interval > 0)
    )
    expected_intervals = (
        intervals.groupBy("meter_id", "pause")
        .count()
        .groupBy("meter_id")
        .agg(min_by(interval, struct(-col("count"), interval)).alias("step"))
    )
    return (
        lookup_join(intervals, expected_intervals, "meter_id")
        .filter(interval >= 2 * expected_interval)
        .select(
            "meter_id",
            from_micros(col("previous")).alias("gap_start"),
            from_micros(ts_micros).alias("gap_end"),
            (expected_interval / MICROS_PER_SECOND).alias("step_seconds"),
            (call_function("div", interval, expected_interval) - 1).alias("missed"),
        )
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count minutes and hours with measured data per meter and day, including days with no data."""
    # Use a per-hour bitmask to count distinct minutes without shuffling a row for each minute.
    minute_bit = call_function("shiftleft", lit(1).cast("bigint"), minute("reading_ts"))
    coverage = (
        read_input(spark, data_dir, READINGS, DATA_WINDOW)
        .groupBy("meter_id", reading_day(), hour_of_day())
        .agg(
            samples(),
            bit_or(when(is_zero_filled(), 0).otherwise(minute_bit)).alias("minutes"),
        )
        .groupBy("meter_id", "reading_day")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum(bit_count("minutes")).cast("int").alias("minutes_covered"),
            count_if(col("minutes") != 0).cast("int").alias("hours_covered"),
        )
    )
    day = col("reading_day")
    next_day = lead(day).over(Window.partitionBy("meter_id").orderBy(day))
    filled = coverage.withColumn(
        "through", coalesce(date_sub(next_day, 1), day)
    ).withColumn("calendar_day", explode(sequence(day, "through")))
    return filled.select(
        "meter_id",
        col("calendar_day").alias("reading_day"),
        *[
            when(col("calendar_day") == day, col(name)).otherwise(0).alias(name)
            for name in ("samples", "minutes_covered", "hours_covered")
        ],
    )


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which zero-filled missing values bias a meter's mean power downwards."""
    return (
        read_input(spark, data_dir, READINGS)
        .groupBy("meter_id", reading_day())
        .agg(
            samples(),
            count_if(is_zero_filled()).alias("zero_filled"),
            avg(POWER).alias("avg_power"),
            avg(when(~is_zero_filled(), col(POWER))).alias("measured_avg_power"),
        )
        .filter(col("zero_filled") > 0)
    )


def consumption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset: date range, out-of-window dates, invalid or duplicate times, nulls."""
    null_count = sum(col(measure).isNull().cast("int") for measure in RECORD_MEASURES)
    records = read_input(spark, data_dir, CONSUMPTION).withColumns(
        {
            "moment": combine_date_time(col("rec_date"), col("rec_time")),
            "nulls": null_count,
        }
    )
    return records.groupBy("dataset_id").agg(
        count("*").alias("record_count"),
        F.min("rec_date").alias("first_date"),
        F.max("rec_date").alias("last_date"),
        count_if(~DATA_WINDOW.holds_day("rec_date")).alias("outside_window"),
        count_if(col("moment").isNull()).alias("bad_times"),
        (count("moment") - count_distinct("moment")).alias("repeated_times"),
        count_if(col("nulls") == len(RECORD_MEASURES)).alias("all_missing"),
        count_if(col("nulls").between(1, len(RECORD_MEASURES) - 1)).alias(
            "some_missing"
        ),
    )


def consumption_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing power values between the previous and next measured values."""
    consumption = read_input(spark, data_dir, CONSUMPTION)
    records = consumption.filter(is_valid_time(col("rec_time"))).select(
        "record_id",
        "dataset_id",
        to_micros(combine_date_time(col("rec_date"), col("rec_time"))).alias("at"),
        col(POWER).alias("power"),
    )
    measurement = when(col("power").isNotNull(), struct("record_id", "at", "power"))
    series = OrderedGroups.of(
        records, ["dataset_id"], ["at", "record_id"], consumption.count()
    )
    with_neighbours = series.running(
        records, before=nearest_before(measurement), after=nearest_after(measurement)
    )

    before, after = col("before"), col("after")
    weight = coalesce(try_divide(col("at") - before.at, after.at - before.at), lit(0.5))
    return with_neighbours.filter(col("power").isNull()).select(
        "record_id",
        "dataset_id",
        from_micros(col("at")).alias("reading_ts"),
        before.record_id.alias("before_id"),
        after.record_id.alias("after_id"),
        (before.power + (after.power - before.power) * weight).alias("filled_power"),
    )


def request_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the date range of each replay and analysis request against the data window."""
    replays, analyses = (
        read_input(spark, data_dir, spec).select(
            lit(source).alias("request_source"),
            "request_id",
            trimmed(col("start_date")).alias("start"),
            trimmed(col("end_date")).alias("end"),
        )
        for source, spec in (
            ("replay", REPLAY_REQUESTS),
            ("analysis", ANALYSIS_REQUESTS),
        )
    )
    start, end = col("start"), col("end")
    start_date = iso_date(start)
    end_date = iso_date(end)
    status = (
        when(is_invalid_date(start) | is_invalid_date(end), "bad_date")
        .when(
            ~DATA_WINDOW.holds_day(start_date) | ~DATA_WINDOW.holds_day(end_date),
            "outside",
        )
        .when(start_date > end_date, "inverted")
        .otherwise("ok")
    )
    return replays.union(analyses).select(
        "request_source", "request_id", status.alias("verdict")
    )
