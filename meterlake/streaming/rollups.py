"""Daily, hourly and sliding-window aggregates, updated incrementally from the topic."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, explode, expr, lit, when

from meterlake.functions.clock import (
    MICROS_PER_MINUTE,
    from_micros,
    timestamp_literal,
    utc_now,
    slot_start_micros,
    slot_start,
)
from meterlake.functions.readings import merged_power_aggs, merged_rollup_aggs, samples
from meterlake.operators.joins import prefilter_by_keys
from meterlake.operators.rollup import roll_up
from meterlake.schemas import (
    ANALYTICS_DAILY,
    EVENT_TYPES,
    POWER,
    TableSpec,
    double_columns,
)
from meterlake.session import shuffles_sized_for
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached
from meterlake.sources.table import Batch
from meterlake.streaming.consumer import Consumer, upsert_aggregates, set_up_trial_run

# Allowed lateness: an hourly window closes this long after it ends.
GRACE_HOURS = 2
WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

LIVE_DAILY = replace(ANALYTICS_DAILY, name="live_daily")
ANALYTICS_HOURLY = TableSpec(
    "analytics_hourly",
    {
        "meter_id": "bigint",
        "hour_start": "timestamp_ntz",
        "samples": "bigint",
        **double_columns("avg_power", "peak_power"),
        "late_samples": "bigint",
    },
    key=("meter_id", "hour_start"),
    day="hour_start",
    sort=("meter_id", "hour_start"),
)
LATE_EVENTS = TableSpec(
    "late_events",
    {"message_id": "bigint", "produced_at": "timestamp_ntz", **EVENT_TYPES},
    key=("message_id",),
    day="produced_at",
)
FLEET_WINDOWS = TableSpec(
    "fleet_windows",
    {
        "window_start": "timestamp_ntz",
        "samples": "bigint",
        "meter_count": "bigint",
        **double_columns("avg_power", "peak_power"),
    },
    key=("window_start",),
)
FLEET_WINDOW_METERS = TableSpec(
    "fleet_window_meters",
    {"window_start": "timestamp_ntz", "meter_id": "bigint"},
    key=("window_start", "meter_id"),
    day="window_start",
)


def keep_daily_rollup(consumer: Consumer, lake: Lake) -> int:
    """Merge each micro-batch into the affected meter-day rows of ``live_daily``.

    The table has the same schema as the nightly rollup, but only this stream writes to it, so
    both jobs can run without double-counting events.
    """
    merge_aggs = [*merged_rollup_aggs(), F.max("computed_at").alias("computed_at")]

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        daily_metrics = roll_up(batch_df).withColumn(
            "computed_at", timestamp_literal(utc_now())
        )
        return upsert_aggregates(
            lake.table(LIVE_DAILY), daily_metrics, merge_aggs, batch
        )

    return consumer.run(consumer.events().select(*EVENT_TYPES), write_batch)


def close_hours(consumer: Consumer, lake: Lake) -> int:
    """Maintain hourly aggregates per meter and route late events to ``late_events``.

    An event is late if it was produced after its hourly window closed. This depends only on the
    message's event and produce timestamps, so reruns are deterministic.
    """
    closes_at = col("hour_start") + expr(f"INTERVAL {1 + GRACE_HOURS} HOURS")
    events = (
        consumer.events()
        .select(*LATE_EVENTS.columns, slot_start("reading_ts", 60).alias("hour_start"))
        .withColumn("is_late", col("produced_at") >= closes_at)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        on_time_power = when(~col("is_late"), col(POWER))
        # Treat each event as a partial aggregate, so one groupBy merges new and stored rows.
        hourly_partials = batch_df.select(
            *ANALYTICS_HOURLY.key,
            on_time_power.isNotNull().cast("bigint").alias("samples"),
            on_time_power.alias("avg_power"),
            on_time_power.alias("peak_power"),
            col("is_late").eqNullSafe(True).cast("bigint").alias("late_samples"),
        )
        lake.table(LATE_EVENTS).append(batch_df.filter("is_late"), batch)
        merge_aggs = [*merged_power_aggs(), F.sum("late_samples").alias("late_samples")]
        return upsert_aggregates(
            lake.table(ANALYTICS_HOURLY), hourly_partials, merge_aggs, batch
        )

    return consumer.run(events, write_batch)


def _aggregate_meter_windows(events: DataFrame) -> DataFrame:
    """Aggregate power per meter and window, pre-aggregating before exploding into windows."""
    slot_metrics = events.groupBy(
        "meter_id", slot_start_micros("reading_ts", SLIDE_MINUTES).alias("slot")
    ).agg(samples(), avg(POWER).alias("avg_power"), F.max(POWER).alias("peak_power"))
    window_starts = [
        col("slot") - minutes * MICROS_PER_MINUTE
        for minutes in range(0, WINDOW_MINUTES, SLIDE_MINUTES)
    ]
    exploded_df = slot_metrics.withColumn("start", explode(array(*window_starts)))
    window_metrics = exploded_df.groupBy("start", "meter_id").agg(*merged_power_aggs())
    return window_metrics.withColumn("window_start", from_micros(col("start"))).drop(
        "start"
    )


def track_fleet_load(consumer: Consumer, lake: Lake) -> int:
    """Maintain fleet power aggregates over sliding windows, with exact distinct meter counts.

    A membership table records the meters already counted in each window. It is written last, so
    a retried batch only finds its own meters there if the window aggregates include them too.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        membership_table = lake.table(FLEET_WINDOW_METERS)
        meter_metrics = _aggregate_meter_windows(batch_df)
        existing_members = prefilter_by_keys(
            membership_table.read_around(meter_metrics), meter_metrics, ["window_start"]
        )
        counted_meters = existing_members.withColumn("was_counted", lit(True))
        is_new = col("was_counted").isNull()
        max_exploded_rows = batch_df.count() * (WINDOW_MINUTES // SLIDE_MINUTES)
        with (
            shuffles_sized_for(batch_df.sparkSession, max_exploded_rows),
            cached(
                meter_metrics.join(
                    counted_meters, list(FLEET_WINDOW_METERS.key), "left"
                )
            ) as flagged_df,
        ):
            fleet_metrics = flagged_df.groupBy("window_start").agg(
                *merged_power_aggs(), count_if(is_new).alias("meter_count")
            )
            merge_aggs = [
                *merged_power_aggs(),
                F.sum("meter_count").alias("meter_count"),
            ]
            rows_written = upsert_aggregates(
                lake.table(FLEET_WINDOWS), fleet_metrics, merge_aggs, batch
            )
            membership_table.append(flagged_df.filter(is_new), batch, alone=True)
        return rows_written

    return consumer.run(
        consumer.events().select("meter_id", "reading_ts", POWER), write_batch
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup of the topic's events, built incrementally from an empty table."""
    consumer, lake = set_up_trial_run(spark, data_dir)
    keep_daily_rollup(consumer, lake)
    return lake.table(LIVE_DAILY).read().drop("computed_at")


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly aggregates of the topic's events, including late event counts."""
    consumer, lake = set_up_trial_run(spark, data_dir)
    close_hours(consumer, lake)
    return lake.table(ANALYTICS_HOURLY).read()


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's mean and peak power over one-hour windows sliding every 15 minutes."""
    consumer, lake = set_up_trial_run(spark, data_dir)
    track_fleet_load(consumer, lake)
    return lake.table(FLEET_WINDOWS).read()
