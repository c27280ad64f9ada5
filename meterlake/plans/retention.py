"""Retention jobs that archive expired raw readings while preserving their daily metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterlake.days import DayRange
from meterlake.errors import retry_on_conflict
from meterlake.functions.readings import reading_day
from meterlake.operators.joins import prefilter_by_keys
from meterlake.operators.rollup import METRIC_COLUMNS, KEY, roll_up
from meterlake.plans.rollup import upsert_metrics
from meterlake.schemas import ANALYTICS_DAILY, READINGS
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialise

log = logging.getLogger(__name__)

READINGS_ARCHIVE = replace(READINGS, name="readings_archive", serial=None)


@dataclass(frozen=True)
class RetentionReport:
    """Counts of readings archived in this run and remaining in the live table."""

    rows_archived: int
    rows_left: int


def archive_readings(lake: Lake, cutoff: date) -> RetentionReport:
    """Archive readings before ``cutoff``, refresh their daily rollups, then delete the live rows.

    Daily metrics are computed from all of a day's archived rows, so late-arriving readings are
    combined with earlier ones. Each step is idempotent and the live rows are deleted last, so a
    rerun completes an interrupted run. Concurrently ingested readings are left for the next run.
    """
    expired_days = DayRange(last=cutoff - timedelta(days=1))

    def archive_expired() -> RetentionReport:
        live = lake.table(READINGS)
        archive = lake.table(READINGS_ARCHIVE)
        expired_readings = live.read(expired_days)
        daily_counts = materialise(
            expired_readings.groupBy("meter_id", reading_day()).count()
        )
        days = daily_counts.select(col("reading_day").alias("reading_ts"))

        archived_ids = archive.read_around(days).select("reading_id")
        archive.append(
            expired_readings.join(archived_ids, "reading_id", "left_anti"), alone=True
        )
        metrics = roll_up(
            prefilter_by_keys(archive.read_around(days), daily_counts, ["meter_id"])
        )
        upsert_metrics(lake, metrics.join(daily_counts, KEY, "left_semi"), days)
        live.remove(lambda df: df.filter(~expired_days.holds_time()), around=days)
        return RetentionReport(
            daily_counts.agg(F.sum("count")).first()[0] or 0, live.read().count()
        )

    report = retry_on_conflict(archive_expired)
    log.info("archived the readings before %s: %s", cutoff, report)
    return report


def readings_retention(
    spark: SparkSession, data_dir: str, cutoff: str = "2007-04-01"
) -> DataFrame:
    """Run retention and return the live and archived row counts and metrics per meter and day."""
    lake = Lake.working_copy(spark, data_dir, READINGS, ANALYTICS_DAILY)
    archive_readings(lake, DayRange.from_iso(cutoff).first)
    summary = lake.table(ANALYTICS_DAILY).read()
    count_specs = {"live_rows": READINGS, "archived_rows": READINGS_ARCHIVE}
    for column, spec in count_specs.items():
        grouped = lake.table(spec).read().groupBy("meter_id", reading_day())
        summary = summary.join(grouped.agg(count("*").alias(column)), KEY, "full")
    return summary.fillna(0, list(count_specs)).select(
        *KEY, *count_specs, *METRIC_COLUMNS, "samples"
    )
