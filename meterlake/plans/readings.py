"""Maintenance and export jobs for the readings table. None of these jobs modifies the rollup."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from meterlake.days import DayRange
from meterlake.errors import retry_on_conflict
from meterlake.operators.joins import split_hot_keys
from meterlake.operators.ordered import with_row_number
from meterlake.operators.readings import (
    DELETE_OPS,
    find_readings_to_delete,
    deduplicate_by_timestamp,
    filter_by_meter,
)
from meterlake.schemas import (
    ANALYTICS_DAILY,
    MESSAGE_ORIGIN,
    READING_COLUMNS,
    READING_MEASURES,
    READING_REQUESTS,
    READINGS,
    TIME_ORDER,
)
from meterlake.session import get_task_count
from meterlake.sources.inputs import read_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialise
from meterlake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeduplicationResult:
    """Deduplicated readings with ``copies`` and ``conflicting``, and the saved duplicate report."""

    kept: DataFrame
    report: DataFrame


def delete_readings(lake: Lake, requests: DataFrame) -> DataFrame:
    """Apply ``delete`` and ``delete_by_meter`` requests and return the deleted row count for each.

    Each reading is attributed to the first matching request. Only day partitions with deleted
    readings are rewritten, and concurrently ingested readings are preserved.
    """

    def apply_deletes() -> DataFrame:
        table = lake.table(READINGS)
        matched = find_readings_to_delete(table.read(), requests)
        table.remove(
            lambda df: df.join(matched, "reading_id", "left_anti"), around=matched
        )
        return matched

    deleted_readings = retry_on_conflict(apply_deletes)
    counts = deleted_readings.groupBy(col("deleted_by").alias("request_id")).count()
    is_not_found = (col("op") == "delete") & col("count").isNull()
    return (
        requests.filter(col("op").isin(*DELETE_OPS))
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            "op",
            when(is_not_found, "not_found").otherwise("deleted").alias("status"),
            coalesce("count", lit(0)).alias("deleted"),
        )
    )


def purge_readings(lake: Lake) -> int:
    """Truncate the readings table, leaving it readable, and return the deleted row count."""

    def purge() -> int:
        table = lake.table(READINGS)
        row_count = table.read().count()
        table.remove(lambda df: df.limit(0))
        return row_count

    deleted_count = retry_on_conflict(purge)
    log.info("purged %d readings", deleted_count)
    return deleted_count


def deduplicate_readings(lake: Lake) -> DeduplicationResult:
    """Keep the first reading per meter and timestamp, and report those that had duplicates.

    Partial aggregates are much larger than a reading, so raw readings are shuffled into partitions
    small enough to aggregate in memory. Only hot keys are pre-aggregated before the shuffle.
    """
    table = lake.table(READINGS)
    dedup_keys = ["meter_id", "reading_ts"]
    readings = table.read()
    regular_rows, hot_rows = split_hot_keys(readings, dedup_keys)
    shuffled = regular_rows.repartition(
        get_task_count(lake.spark, readings.count()), *dedup_keys
    )
    parts = [
        deduplicate_by_timestamp(df, carried=list(MESSAGE_ORIGIN))
        for df in (shuffled, hot_rows)
    ]
    deduped = materialise(DataFrame.unionByName(*parts))
    row_count = table.overwrite(deduped)
    log.info("%d readings are left after de-duplication", row_count)
    duplicates = deduped.filter(col("copies") > 1).select(
        "reading_id", "copies", "conflicting"
    )
    return DeduplicationResult(
        deduped, lake.save_report("repeated_readings", duplicates)
    )


def export_readings(
    table: Table, path: str, days: DayRange, meter_id: int | None = None
) -> DataFrame:
    """Export the readings in ``days`` to the new directory ``path`` and read them back.

    ``row_no`` numbers the rows chronologically, and the file names sort in the same order.
    """
    readings = filter_by_meter(table.read(days), meter_id)
    export = with_row_number(readings, [], TIME_ORDER, "row_no").select(
        "row_no", *READING_COLUMNS
    )
    export.write.parquet(path)
    return table.spark.read.schema(export.schema).parquet(path)


def readings_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reading delete requests and return the outcome of each."""
    lake = Lake.working_copy(spark, data_dir, READINGS)
    return delete_readings(lake, read_input(spark, data_dir, READING_REQUESTS))


def readings_purge_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the readings and return one row with the deleted, remaining and rollup row counts."""
    lake = Lake.working_copy(spark, data_dir, READINGS, ANALYTICS_DAILY)
    deleted_count = purge_readings(lake)
    readings, rollup = (
        lake.table(spec).read().select(lit(spec is READINGS).alias("is_reading"))
        for spec in (READINGS, ANALYTICS_DAILY)
    )
    return readings.union(rollup).agg(
        lit(deleted_count).cast("bigint").alias("deleted"),
        count_if("is_reading").alias("readings_left"),
        count_if(~col("is_reading")).alias("rollup_rows"),
    )


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings with the number of copies of each."""
    lake = Lake.working_copy(spark, data_dir, READINGS)
    return deduplicate_readings(lake).kept.select(
        "meter_id",
        "reading_ts",
        "reading_id",
        *READING_MEASURES,
        "copies",
        "conflicting",
    )


def readings_range_export(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2007-01-01",
    end: str | None = "2007-01-31",
    meter_id: int | None = None,
) -> DataFrame:
    """Write all readings partitioned by day, then export a date range using partition pruning."""
    days = DayRange.from_iso(start, end)
    lake = Lake.scratch(spark)
    table = lake.table(READINGS)
    table.append(read_input(spark, data_dir, READINGS))
    return export_readings(
        table, lake.output_path("exports", "readings"), days, meter_id
    )
