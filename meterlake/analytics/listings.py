"""Lookup and listing queries for readings, daily rollups, consumption records and meters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from meterlake.days import DayRange
from meterlake.functions.dates import iso_timestamp_text
from meterlake.operators.joins import prefilter_by_keys
from meterlake.operators.ordered import with_row_number
from meterlake.operators.pages import DEFAULT_PAGE_SIZE, with_page_numbers, get_page
from meterlake.operators.readings import check_not_empty, filter_by_meter
from meterlake.schemas import (
    ANALYTICS_DAILY,
    CONSUMPTION,
    CONSUMPTION_REQUESTS,
    METER_REQUESTS,
    METERS,
    POWER,
    READING_COLUMNS,
    READING_REQUESTS,
    READINGS,
    TIME_ORDER,
)
from meterlake.sources.inputs import read_input


def lookup_by_key(requests: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Left join ``requests`` to ``records`` on ``key``, flagging matches in a ``found`` column."""
    value_cols = [name for name in records.columns if name != key]
    flagged = prefilter_by_keys(records, requests, [key]).withColumn("found", lit(True))
    joined = requests.select("request_id", key).join(flagged, key, "left")
    return joined.select(
        "request_id", key, col("found").isNotNull().alias("found"), *value_cols
    )


def _activity_aggs() -> list[Column]:
    return [
        count("*").alias("reading_count"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    ]


def reading_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored reading for each ``fetch`` request."""
    fetch_requests = read_input(spark, data_dir, READING_REQUESTS).filter(
        col("op") == "fetch"
    )
    readings = read_input(spark, data_dir, READINGS).select(*READING_COLUMNS)
    return lookup_by_key(fetch_requests, readings, "reading_id")


def consumption_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored record targeted by each ``patch`` or ``delete`` request."""
    requests = read_input(spark, data_dir, CONSUMPTION_REQUESTS)
    change_requests = requests.filter(col("op").isin("patch", "delete"))
    return lookup_by_key(
        change_requests, read_input(spark, data_dir, CONSUMPTION), "record_id"
    )


def meter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored meter targeted by each ``rename`` or ``delete`` request."""
    requests = read_input(spark, data_dir, METER_REQUESTS)
    change_requests = requests.filter(col("op").isin("rename", "delete"))
    return lookup_by_key(
        change_requests, read_input(spark, data_dir, METERS), "meter_id"
    )


def readings_page(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    meter_id: int | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of readings, ordered by time."""
    readings = read_input(spark, data_dir, READINGS, DayRange.from_iso(start, end))
    return get_page(
        filter_by_meter(readings, meter_id).select(*READING_COLUMNS),
        TIME_ORDER,
        limit,
        offset,
    )


def consumption_page(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of consumption records, ordered by id."""
    records = read_input(
        spark, data_dir, CONSUMPTION, DayRange.from_flexible(start, end)
    )
    return get_page(records, ["record_id"], limit, offset)


def consumption_range_pages(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "1/1/07",
    end: str | None = "31/1/2007",
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return all consumption records in a date range, paginated in id order."""
    records = read_input(
        spark, data_dir, CONSUMPTION, DayRange.from_flexible(start, end)
    )
    pages = with_page_numbers(records, ["record_id"], limit)
    return pages.select("record_id", "page_no", "row_no", *CONSUMPTION.columns[1:])


def rollup_listing(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    meter_id: int | None = None,
    required: bool = False,
) -> DataFrame:
    """List the stored daily metrics for one meter or all meters, ordered by meter and day."""
    date_range = DayRange.from_iso(start, end)
    rollup = filter_by_meter(
        read_input(spark, data_dir, ANALYTICS_DAILY, date_range), meter_id
    )
    return check_not_empty(
        rollup, f"daily figures from {date_range}", required
    ).orderBy(*ANALYTICS_DAILY.key)


def meter_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all registered meters, including inactive ones, numbered by id with activity stats."""
    last_power = max_by(POWER, struct(*TIME_ORDER)).alias("last_power")
    activity = (
        read_input(spark, data_dir, READINGS)
        .groupBy("meter_id")
        .agg(*_activity_aggs(), last_power)
    )
    numbered = with_row_number(
        read_input(spark, data_dir, METERS), [], ["meter_id"], "list_no"
    )
    return numbered.join(activity, "meter_id", "left").select(
        "meter_id",
        "list_no",
        "meter_name",
        iso_timestamp_text(col("created_at")).alias("created_text"),
        coalesce("reading_count", lit(0)).alias("reading_count"),
        "first_ts",
        "last_ts",
        "last_power",
    )


def unregistered_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter ids that have readings or rollup rows but are missing from the registry."""
    activity = (
        read_input(spark, data_dir, READINGS).groupBy("meter_id").agg(*_activity_aggs())
    )
    rollup = read_input(spark, data_dir, ANALYTICS_DAILY)
    rollup_counts = rollup.groupBy("meter_id").agg(count("*").alias("rollup_rows"))
    return (
        activity.join(rollup_counts, "meter_id", "full")
        .join(read_input(spark, data_dir, METERS), "meter_id", "left_anti")
        .fillna(0, ["reading_count", "rollup_rows"])
        .select("meter_id", "reading_count", "rollup_rows", "first_ts", "last_ts")
    )
