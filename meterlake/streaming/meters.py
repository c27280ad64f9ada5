"""Per-meter streaming jobs: latest reading, peak power alerts and reporting sessions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, struct

from meterlake.days import DATA_WINDOW, DayRange
from meterlake.functions.clock import slot_start_micros
from meterlake.functions.readings import samples
from meterlake.operators.joins import skew_aware_left_join
from meterlake.operators.ordered import OrderedGroups, max_before
from meterlake.schemas import ANALYTICS_DAILY, METERS, POWER, TableSpec, double_columns
from meterlake.sources.lake import Lake
from meterlake.sources.table import Batch
from meterlake.streaming.consumer import (
    POSITION,
    Consumer,
    upsert_aggregates,
    merge_into,
    set_up_trial_run,
)

SESSION_GAP_MINUTES = 90
_LATEST = ("reading_ts", "message_id", POWER, "voltage")

METER_STATE = TableSpec(
    "meter_state",
    {
        "meter_id": "bigint",
        "meter_name": "string",
        "message_id": "bigint",
        "reading_ts": "timestamp_ntz",
        **double_columns(POWER, "voltage"),
        "event_count": "bigint",
    },
    key=("meter_id",),
)
POWER_RECORDS = TableSpec(
    "power_records", {"meter_id": "bigint", "peak_power": "double"}, key=("meter_id",)
)
PEAK_ALERTS = TableSpec(
    "peak_alerts",
    {
        "message_id": "bigint",
        "meter_id": "bigint",
        "reading_ts": "timestamp_ntz",
        **double_columns(POWER, "previous_peak"),
    },
    key=("message_id",),
    day="reading_ts",
)
REPORTING_SESSIONS = TableSpec(
    "reporting_sessions",
    {
        "meter_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "samples": "bigint",
        "peak_power": "double",
    },
    key=("meter_id", "session_start"),
    day="session_end",
    sort=("meter_id",),
)


def keep_meter_state(consumer: Consumer, lake: Lake) -> int:
    """Upsert each meter's latest reading into ``meter_state``, enriched with its registered name.

    Events outside the data window are ignored, so a far-future timestamp can't block later updates.
    Name changes are picked up on the meter's next event.
    """
    latest = F.max(struct(*_LATEST)).alias("latest")
    states = (
        consumer.events()
        .filter(DATA_WINDOW.holds_time())
        .groupBy("meter_id")
        .agg(latest, count("*").alias("event_count"))
        .select("meter_id", "latest.*", "event_count")
    )

    def write_batch(updates_df: DataFrame, batch: Batch) -> int:
        enriched_df = updates_df.join(lake.table(METERS).read(), "meter_id", "left")
        return lake.table(METER_STATE).upsert(enriched_df, batch)

    return consumer.run(states, write_batch, output_mode="update")


def raise_peak_alerts(consumer: Consumer, lake: Lake) -> int:
    """Append an alert for each event whose power exceeds its meter's previous peak.

    Peaks are seeded from the daily rollup. For a meter missing from the rollup, the first event
    sets the baseline. Peaks are committed after the alerts, so a replayed batch is never compared
    against its own peaks.
    """
    if not lake.table(POWER_RECORDS).version:
        by_meter = lake.table(ANALYTICS_DAILY).read().groupBy("meter_id")
        lake.table(POWER_RECORDS).overwrite(
            by_meter.agg(F.max("peak_power").alias("peak_power"))
        )

    def write_batch(events: DataFrame, batch: Batch) -> int:
        peaks_table = lake.table(POWER_RECORDS)
        power = col(POWER)
        candidates = skew_aware_left_join(
            events, peaks_table.read(), ["meter_id"]
        ).filter(col("peak_power").isNull() | (power > col("peak_power")))
        alerts = (
            OrderedGroups.of(candidates, ["meter_id"], ["message_id"])
            .running(candidates, batch_peak=max_before(power))
            .withColumn("previous_peak", greatest("peak_power", "batch_peak"))
            .filter(power > col("previous_peak"))
        )
        alert_count = lake.table(PEAK_ALERTS).append(alerts, batch)
        peaks = events.groupBy("meter_id").agg(F.max(power).alias("peak_power"))
        upsert_aggregates(
            peaks_table, peaks, [F.max("peak_power").alias("peak_power")], batch
        )
        return alert_count

    events = consumer.events().select(*POSITION, "meter_id", "reading_ts", POWER)
    return consumer.run_in_order(events, write_batch)


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each meter's intervals that overlap or are at most the session gap apart."""
    window = Window.partitionBy("meter_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    return (
        spans.withColumn("is_after_gap", col("session_start") > prev_max_end + gap)
        .withColumn("session_no", count_if("is_after_gap").over(window))
        .groupBy("meter_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("samples").alias("samples"),
            F.max("peak_power").alias("peak_power"),
        )
        .drop("session_no")
    )


def track_sessions(consumer: Consumer, lake: Lake) -> int:
    """Maintain each meter's reporting sessions, merging two when a late event bridges their gap.

    Events in a tumbling window as long as the session gap always share a session. They are
    pre-aggregated, so the per-meter sort is bounded by the time range rather than by event volume.
    """
    gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")

    def write_batch(events: DataFrame, batch: Batch) -> int:
        # Use the batch's SparkSession so its shuffle settings apply to the adjacent-session lookup.
        table = replace(lake, spark=events.sparkSession).table(REPORTING_SESSIONS)
        spans = (
            events.groupBy(
                "meter_id", slot_start_micros("reading_ts", SESSION_GAP_MINUTES)
            )
            .agg(
                F.min("reading_ts").alias("session_start"),
                F.max("reading_ts").alias("session_end"),
                samples(),
                F.max(POWER).alias("peak_power"),
            )
            .select(*REPORTING_SESSIONS.columns)
        )
        # Sessions are partitioned by end date, and those ending before the cutoff can't be merged.
        cutoff = events.agg(
            F.min(col("reading_ts") - gap).cast("date").cast("string")
        ).first()[0]
        existing_df = table.read(
            DayRange.from_iso(max(cutoff or "", date.min.isoformat()))
        )
        is_within_gap = (
            (existing_df.meter_id == spans.meter_id)
            & (spans.session_start <= existing_df.session_end + gap)
            & (existing_df.session_start <= spans.session_end + gap)
        )
        adjacent_sessions = existing_df.join(spans, is_within_gap, "left_semi")
        return merge_into(
            table, spans, merge_sessions, around=adjacent_sessions, batch=batch
        )

    return consumer.run(
        consumer.events().select("meter_id", "reading_ts", POWER), write_batch
    )


def stream_meter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each meter's latest reading."""
    consumer, lake = set_up_trial_run(spark, data_dir, METERS)
    keep_meter_state(consumer, lake)
    return lake.table(METER_STATE).read()


def stream_peak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the resulting peak power alerts."""
    consumer, lake = set_up_trial_run(spark, data_dir, ANALYTICS_DAILY)
    raise_peak_alerts(consumer, lake)
    return lake.table(PEAK_ALERTS).read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each meter's reporting sessions."""
    consumer, lake = set_up_trial_run(spark, data_dir)
    track_sessions(consumer, lake)
    return lake.table(REPORTING_SESSIONS).read()
