"""Batch processing of analysis requests, each with its own meter and date range.

Readings are pre-aggregated per meter and day, and requests are joined to that aggregate, so each
meter's data is read only once regardless of how many requests reference it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from meterlake.analytics.usage import (
    compute_daily_averages,
    select_peak_hour,
    hourly_aggs,
)
from meterlake.functions.clock import day_literal
from meterlake.functions.dates import is_invalid_date, iso_date
from meterlake.functions.exact import round_millionths, sum_millionths
from meterlake.functions.readings import hour_of_day, reading_day
from meterlake.operators.joins import join_date_ranges, prefilter_by_keys
from meterlake.operators.pages import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    get_requested_pages,
)
from meterlake.operators.rollup import METRIC_COLUMNS
from meterlake.schemas import (
    ANALYSIS_REQUESTS,
    ANALYTICS_DAILY,
    READING_COLUMNS,
    READINGS,
    SUB_METERS,
)
from meterlake.session import run_concurrently
from meterlake.sources.inputs import read_input
from meterlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Request kinds that are served from raw readings.
_RAW_KINDS = ("averages", "peaks", "categories", "readings")


@dataclass(frozen=True)
class Responses:
    """Sorted result rows for a request batch, and the requests that returned no results.

    In ``unanswered``, ``status`` is either ``invalid`` (with a ``cause``) or ``not_found``.
    """

    answers: DataFrame
    unanswered: DataFrame


def validate_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return requests of the given kinds with their parsed date range and any rejection ``cause``.

    An empty date leaves that end of the range unbounded. The meter and both dates are optional for
    ``readings`` requests and required for all other kinds. Rejected requests have a null range.
    """
    start = col("start_date")
    end = col("end_date")
    limit = coalesce("page_limit", lit(DEFAULT_PAGE_SIZE))
    offset = coalesce("page_offset", lit(0))
    is_paginated = col("kind") == "readings"
    rejection_reason = (
        when(~is_paginated & col("meter_id").isNull(), "no_meter")
        .when(~is_paginated & (start.isNull() | end.isNull()), "no_date")
        .when(is_invalid_date(start) | is_invalid_date(end), "bad_date")
        .when(is_paginated & ~limit.between(1, MAX_PAGE_SIZE), "bad_limit")
        .when(is_paginated & (offset < 0), "bad_offset")
    )
    first_day = coalesce(iso_date(start), day_literal(date.min))
    last_day = coalesce(iso_date(end), day_literal(date.max))
    is_valid = col("cause").isNull()
    return (
        requests.filter(col("kind").isin(*kinds))
        .withColumn("cause", rejection_reason)
        .select(
            "request_id",
            "kind",
            "meter_id",
            when(is_valid, first_day).alias("first_day"),
            when(is_valid, last_day).alias("last_day"),
            limit.alias("page_limit"),
            offset.alias("page_offset"),
            "cause",
        )
    )


def _with_status(responses: DataFrame, result_col: str) -> DataFrame:
    status = (
        when(col("cause").isNotNull(), "invalid")
        .when(col(result_col).isNull(), "not_found")
        .otherwise("ok")
    )
    return responses.withColumn("status", status)


def _save_responses(
    lake: Lake, name: str, responses: DataFrame, sort_col: str, columns: Sequence[str]
) -> Responses:
    """Save all ``responses`` as one report. A null ``sort_col`` marks an unanswered request."""
    status = col("status")
    observation = Observation()
    counts = [
        count_if(status == outcome).alias(outcome)
        for outcome in ("invalid", "not_found")
    ]
    with_status = _with_status(responses, sort_col).select(
        "request_id", "status", "cause", *columns
    )
    report = lake.save_report(name, with_status.observe(observation, *counts))
    log.info("%s: requests without an answer: %s", name, observation.get)
    return Responses(
        report.filter(status == "ok")
        .select("request_id", *columns)
        .orderBy("request_id", sort_col),
        report.filter(status != "ok").select("request_id", "status", "cause"),
    )


def serve_daily_metrics(
    lake: Lake, requests: DataFrame, rollup: DataFrame
) -> Responses:
    """Serve ``daily`` requests from the stored rollup, without reading raw data."""
    responses = join_date_ranges(
        validate_requests(requests, "daily"), rollup, "meter_id", "reading_day", "left"
    )
    columns = ["meter_id", "reading_day", *METRIC_COLUMNS, "samples"]
    return _save_responses(lake, "daily_responses", responses, "reading_day", columns)


def serve_daily_averages(
    lake: Lake, requests: DataFrame, readings: DataFrame
) -> Responses:
    """Serve ``averages`` requests from raw readings."""
    validated = validate_requests(requests, "averages")
    averages = compute_daily_averages(
        prefilter_by_keys(readings, validated, ["meter_id"])
    )
    responses = join_date_ranges(validated, averages, "meter_id", "reading_day", "left")
    columns = ["meter_id", "reading_day", "avg_power"]
    return _save_responses(
        lake, "averages_responses", responses, "reading_day", columns
    )


def serve_reading_pages(
    lake: Lake, requests: DataFrame, readings: DataFrame
) -> Responses:
    """Serve ``readings`` requests with one page each, ordered by time."""
    validated = validate_requests(requests, "readings")
    pages = get_requested_pages(validated.filter(col("cause").isNull()), readings)
    responses = validated.select("request_id", "cause").join(
        pages, "request_id", "left"
    )
    return _save_responses(
        lake, "page_responses", responses, "row_no", ["row_no", *READING_COLUMNS]
    )


def answer_peaks_and_categories(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per ``peaks`` or ``categories`` request, with its ``status`` and result.

    Both kinds share a single aggregation of the readings by meter, day and hour.
    """
    validated = validate_requests(requests, "peaks", "categories")
    energy_aggs = [
        sum_millionths(column).alias(name) for name, column in SUB_METERS.items()
    ]
    hour_struct = struct("hour_of_day", "power", "samples", "first_ts", *SUB_METERS)
    daily = (
        prefilter_by_keys(readings, validated, ["meter_id"])
        .groupBy("meter_id", reading_day(), hour_of_day())
        .agg(*hourly_aggs(), *energy_aggs)
        .groupBy("meter_id", "reading_day")
        .agg(collect_list(hour_struct).alias("hours"))
    )
    sum_aggs = [
        F.sum(name).cast("decimal(30,0)").alias(name) for name in ("power", *SUB_METERS)
    ]
    hourly = (
        join_date_ranges(validated, daily, "meter_id", "reading_day")
        .select("request_id", inline("hours"))
        .groupBy("request_id", "hour_of_day")
        .agg(
            *sum_aggs,
            F.sum("samples").alias("samples"),
            F.min("first_ts").alias("first_ts"),
        )
    )
    totals = {name: round_millionths(F.sum(name)) for name in SUB_METERS}
    responses = validated.join(
        select_peak_hour(hourly, ["request_id"], **totals), "request_id", "left"
    )
    result_cols = [
        when(col("kind") == kind, col(name)).alias(name)
        for kind, names in (
            ("peaks", ("peak_hour", "avg_power")),
            ("categories", SUB_METERS),
        )
        for name in names
    ]
    return _with_status(responses, "peak_hour").select(
        "request_id", "kind", "status", *result_cols
    )


def serve_all(lake: Lake, requests: DataFrame) -> DataFrame:
    """Serve requests of every kind, save the responses as reports, and return the status log.

    Only days covered by a valid request are read. For each request, the log records the number of
    stored rows matched and the number of result rows written.
    """
    readings = lake.table(READINGS).read_requested(
        validate_requests(requests, *_RAW_KINDS)
    )
    rollup = lake.table(ANALYTICS_DAILY).read_requested(
        validate_requests(requests, "daily")
    )

    def serve_peaks_and_categories() -> DataFrame:
        responses = answer_peaks_and_categories(requests, readings)
        return lake.save_report("peak_and_category_responses", responses).filter(
            "status = 'ok'"
        )

    results = run_concurrently(
        lake.spark,
        lambda: serve_daily_metrics(lake, requests, rollup).answers,
        lambda: serve_daily_averages(lake, requests, readings).answers,
        lambda: serve_reading_pages(lake, requests, readings).answers,
        serve_peaks_and_categories,
    )
    result_rows = reduce(DataFrame.union, [df.select("request_id") for df in results])
    row_counts = result_rows.groupBy("request_id").agg(count("*").alias("answer_rows"))
    log_rows = _count_matches(requests, readings, rollup).join(
        row_counts, "request_id", "left"
    )
    return lake.save_report(
        "request_log", log_rows.fillna(0, ["matched_rows", "answer_rows"])
    )


def _count_matches(
    requests: DataFrame, readings: DataFrame, rollup: DataFrame
) -> DataFrame:
    """Derive each request's ``status`` and ``matched_rows`` from counts by table, meter and day."""

    def build_join_key(table: Column) -> Column:
        return concat_ws(" ", table, "meter_id").alias("scope")

    raw_table = lit(READINGS.name)
    rollup_table = lit(ANALYTICS_DAILY.name)
    counts = (
        readings.groupBy("meter_id", reading_day())
        .count()
        .select(
            explode(array(build_join_key(raw_table), raw_table)).alias("scope"),
            "reading_day",
            "count",
        )
        .groupBy("scope", "reading_day")
        .agg(F.sum("count").alias("count"))
        .union(rollup.select(build_join_key(rollup_table), "reading_day", lit(1)))
    )
    table = when(col("kind") == "daily", rollup_table).otherwise(raw_table)
    validated = validate_requests(requests, "daily", *_RAW_KINDS).select(
        "*", build_join_key(table)
    )
    matches = (
        join_date_ranges(validated, counts, "scope", "reading_day", "left")
        .groupBy("request_id", "kind", "cause")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "matched_rows", coalesce("count", when(col("kind") == "readings", 0))
        )
    )
    with_status = _with_status(matches, "matched_rows")
    return with_status.select("request_id", "kind", "status", "matched_rows")


def request_batch_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a mixed batch in one run and return each request's status and row counts."""
    lake = Lake.working_copy(spark, data_dir, READINGS, ANALYTICS_DAILY)
    return serve_all(lake, read_input(spark, data_dir, ANALYSIS_REQUESTS))


def rollup_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily metrics for each ``daily`` request."""
    requests = read_input(spark, data_dir, ANALYSIS_REQUESTS)
    rollup = read_input(spark, data_dir, ANALYTICS_DAILY)
    return serve_daily_metrics(Lake.scratch(spark), requests, rollup).answers


def request_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean power for each ``averages`` request."""
    requests = read_input(spark, data_dir, ANALYSIS_REQUESTS)
    readings = read_input(spark, data_dir, READINGS)
    return serve_daily_averages(Lake.scratch(spark), requests, readings).answers


def readings_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page for each ``readings`` request."""
    requests = read_input(spark, data_dir, ANALYSIS_REQUESTS)
    return serve_reading_pages(
        Lake.scratch(spark), requests, read_input(spark, data_dir, READINGS)
    ).answers


def request_peaks_and_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour or category totals for each ``peaks`` or ``categories`` request."""
    requests = read_input(spark, data_dir, ANALYSIS_REQUESTS)
    return answer_peaks_and_categories(requests, read_input(spark, data_dir, READINGS))
