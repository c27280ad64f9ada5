"""Jobs that keep the rollup tables in sync with the readings.

Each job updates ``analytics_daily`` atomically and recomputes its rows from the readings rather
than from previous aggregates, so it can be rerun at any time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from meterlake.days import ALL_DAYS, DayRange
from meterlake.functions.clock import (
    from_micros,
    timestamp_literal,
    utc_now,
    slot_start_micros,
)
from meterlake.functions.readings import reading_day, rollup_aggs
from meterlake.operators.events import decode_valid_events
from meterlake.operators.readings import find_readings_to_delete
from meterlake.operators.rollup import (
    METRIC_COLUMNS,
    KEY,
    find_drift,
    roll_up,
    roll_up_after_deletes,
    roll_up_affected_days,
    summarise_rollup,
)
from meterlake.schemas import (
    ANALYTICS_DAILY,
    ENERGY_COLUMNS,
    EVENT_TYPES,
    POWER,
    READING_MESSAGES,
    READING_REQUESTS,
    READINGS,
    TableSpec,
    double_columns,
)
from meterlake.sources.inputs import read_input, read_text_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached
from meterlake.sources.table import Batch

log = logging.getLogger(__name__)

QUARTER_HOURS = TableSpec(
    "analytics_quarter_hourly",
    {
        "meter_id": "bigint",
        "slot_start": "timestamp_ntz",
        "samples": "bigint",
        **double_columns(
            "avg_power", "min_power", "peak_power", "avg_voltage", *ENERGY_COLUMNS
        ),
    },
    key=("meter_id", "slot_start"),
    day="slot_start",
    sort=("meter_id", "slot_start"),
)


@dataclass(frozen=True)
class RollupReport:
    """The refresh timestamp and the table's row and meter counts after the refresh."""

    computed_at: datetime
    aggregate_rows: int
    meter_count: int


def upsert_metrics(
    lake: Lake, metrics: DataFrame, readings: DataFrame, batch: Batch | None = None
) -> datetime:
    """Upsert ``metrics``, which must fall on the days in ``readings``; return ``computed_at``."""
    computed_at = utc_now()
    updates = metrics.withColumn("computed_at", timestamp_literal(computed_at))
    lake.table(ANALYTICS_DAILY).upsert(
        updates, batch, around=readings.select(reading_day())
    )
    return computed_at


def refresh_rollup(lake: Lake, days: DayRange = ALL_DAYS) -> RollupReport:
    """Run the nightly job: recompute every meter-day that has readings, then verify the table.

    Existing rows for days without readings are retained, so aggregates survive raw data deletion.
    """
    readings = lake.table(READINGS).read(days)
    computed_at = upsert_metrics(lake, roll_up(readings), readings)
    summary = summarise_rollup(lake.table(ANALYTICS_DAILY).read()).first()
    report = RollupReport(computed_at, summary.aggregate_rows, summary.meter_count)
    log.info("refreshed the rollup: %s", report)
    return report


def refresh_touched_days(
    lake: Lake,
    new_readings: DataFrame,
    high_water_mark: int | None = None,
    batch: Batch | None = None,
) -> datetime:
    """Recompute only the meter-days in ``new_readings``, no matter how late the readings arrive.

    If the new readings may already be in the readings table, pass ``high_water_mark`` as the
    highest stored reading ID to include. Returns the ``computed_at`` of the refreshed rows.
    """
    with cached(new_readings.select(*EVENT_TYPES)) as incoming:
        existing = lake.table(READINGS).read_around(incoming)
        if high_water_mark is not None:
            existing = existing.filter(col("reading_id") <= high_water_mark)
        return upsert_metrics(
            lake, roll_up_affected_days(existing, incoming), incoming, batch
        )


def refresh_newly_ingested(lake: Lake) -> None:
    """Recompute the meter-days with readings ingested since this job last ran."""
    table = lake.table(READINGS)
    batch = Batch("newly ingested readings", table.last_id)
    last_processed_id = lake.table(ANALYTICS_DAILY).last_batch(batch.writer)
    if last_processed_id is None:
        upsert_metrics(lake, roll_up(table.read()), table.read(), batch)
    else:
        refresh_touched_days(
            lake,
            table.read().filter(col("reading_id") > last_processed_id),
            last_processed_id,
            batch,
        )


def repair_for_deletes(lake: Lake, requests: DataFrame) -> DataFrame:
    """Recompute the rollup without the readings that ``requests`` delete; report each changed day.

    Unlike the nightly job, this removes days with no remaining readings. Run it before deleting
    the readings, as they are needed to identify the affected days.
    """
    rollup = lake.table(ANALYTICS_DAILY)
    readings = lake.table(READINGS)
    to_delete = find_readings_to_delete(readings.read(), requests)
    existing_days = rollup.read_around(to_delete.select(reading_day())).select(
        *KEY, "computed_at"
    )
    recomputed = roll_up_after_deletes(readings.read_around(to_delete), to_delete)
    affected = recomputed.join(existing_days, KEY, "left")
    has_samples = col("samples") > 0
    repairs = lake.save_report(
        "rollup_repairs",
        affected.select(
            *KEY,
            when(has_samples, "recomputed").otherwise("removed").alias("outcome"),
            col("computed_at").isNotNull().alias("had_row"),
            "deleted",
            *METRIC_COLUMNS,
            "samples",
        ),
    )
    updates = repairs.filter(has_samples).select(
        *KEY,
        *METRIC_COLUMNS,
        "samples",
        timestamp_literal(utc_now()).alias("computed_at"),
    )
    rollup.rewrite(
        lambda df: df.join(repairs, KEY, "left_anti").unionByName(updates), repairs
    )
    return repairs


def resample_quarter_hours(lake: Lake, readings: DataFrame) -> int:
    """Upsert metrics per meter and clock-aligned 15-minute window. Pass whole days of readings."""
    metrics = readings.groupBy(
        "meter_id", slot_start_micros("reading_ts", 15).alias("slot")
    ).agg(
        *rollup_aggs(),
        F.min(POWER).alias("min_power"),
        avg("voltage").alias("avg_voltage"),
    )
    return lake.table(QUARTER_HOURS).upsert(
        metrics.withColumn("slot_start", from_micros(col("slot"))),
        around=readings.select(col("reading_ts").alias("slot_start")),
    )


def _read_refreshed_rollup(lake: Lake, computed_at: datetime) -> DataFrame:
    is_refreshed = (col("computed_at") == timestamp_literal(computed_at)).alias(
        "refreshed"
    )
    rollup = lake.table(ANALYTICS_DAILY).read()
    return rollup.select(*KEY, *METRIC_COLUMNS, "samples", is_refreshed, "computed_at")


def rollup_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return the rollup with recomputed rows flagged as ``refreshed``."""
    lake = Lake.working_copy(spark, data_dir, READINGS, ANALYTICS_DAILY)
    return _read_refreshed_rollup(lake, refresh_rollup(lake).computed_at)


def rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the meter-days affected by the topic's events and return the rollup."""
    lake = Lake.working_copy(spark, data_dir, READINGS, ANALYTICS_DAILY)
    events = decode_valid_events(read_text_input(spark, data_dir, READING_MESSAGES))
    computed_at = refresh_touched_days(lake, events)
    return _read_refreshed_rollup(lake, computed_at).drop("computed_at")


def rollup_repair_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup days that are recomputed or removed because of reading deletes."""
    lake = Lake.working_copy(spark, data_dir, READINGS, ANALYTICS_DAILY)
    return repair_for_deletes(lake, read_input(spark, data_dir, READING_REQUESTS))


def rollup_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, meter count and freshness of the stored rollup."""
    return summarise_rollup(read_input(spark, data_dir, ANALYTICS_DAILY))


def rollup_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the stored rollup and the raw readings."""
    readings = read_input(spark, data_dir, READINGS)
    return find_drift(readings, read_input(spark, data_dir, ANALYTICS_DAILY))


def quarter_hour_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarter-hour table from all readings and return it."""
    lake = Lake.scratch(spark)
    resample_quarter_hours(lake, read_input(spark, data_dir, READINGS))
    return lake.table(QUARTER_HOURS).read()
