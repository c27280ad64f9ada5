"""Replay date ranges of household datasets as meter readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    least,
    lit,
    struct,
    when,
)

from meterlake.days import DATA_WINDOW
from meterlake.functions.clock import day_literal
from meterlake.functions.dates import (
    combine_date_time,
    is_invalid_date,
    is_valid_time,
    iso_date,
)
from meterlake.functions.once import select_without_inlining
from meterlake.operators.joins import (
    REQUESTS_PER_SALT,
    join_date_ranges,
    prefilter_by_keys,
    salted_join,
)
from meterlake.schemas import EVENT_TYPES, READING_MEASURES
from meterlake.session import get_task_count
from meterlake.sources.scratch import materialise

DEFAULT_START = DATA_WINDOW.first
DEFAULT_DAYS_AFTER_START = 10
RECORDS_PER_SALT = 4_096
_DAY_KEY = ["dataset_id", "rec_date"]


def resolve_replay_ranges(requests: DataFrame) -> DataFrame:
    """Validate each request's date range and apply defaults. Both bounds are inclusive.

    ``status`` is ``bad_date``, ``inverted`` or ``published``.
    """
    start = col("start_date")
    end = col("end_date")
    is_invalid = is_invalid_date(start) | is_invalid_date(end)
    first = coalesce(iso_date(start), day_literal(DEFAULT_START))
    default_last = least(
        date_add(first, DEFAULT_DAYS_AFTER_START), day_literal(date.max)
    )
    last = coalesce(iso_date(end), default_last)
    status = (
        when(is_invalid, "bad_date")
        .when(first > last, "inverted")
        .otherwise("published")
    )
    return requests.select(
        "request_id",
        "meter_id",
        "dataset_id",
        status.alias("status"),
        when(~is_invalid, first).alias("first_day"),
        when(~is_invalid, last).alias("last_day"),
    )


def replay_readings(
    requests: DataFrame,
    consumption: DataFrame,
    passthrough_cols: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Return one reading per request and record in its range, keeping ``passthrough_cols``.

    Records with an unparseable time are dropped, and null measures become 0. Ranges are first
    expanded to the days that have records. Those days filter the scan, so other records are
    neither parsed nor shuffled, and the large join is an equi-join. Its parallelism is based on
    the output row count, since a frequently requested day yields far more rows than its files hold.
    """
    ranges = resolve_replay_ranges(requests).filter(col("status") == "published")
    daily_counts = (
        prefilter_by_keys(consumption, ranges, ["dataset_id"])
        .groupBy(*_DAY_KEY)
        .count()
    )
    request_day_counts = materialise(
        join_date_ranges(ranges, daily_counts, *_DAY_KEY).select(
            "request_id", "meter_id", *_DAY_KEY, "count"
        )
    )
    num_tasks = get_task_count(
        requests.sparkSession, request_day_counts.agg(F.sum("count")).first()[0] or 0
    )
    request_days = request_day_counts.drop("count")
    time = col("rec_time")
    records = prefilter_by_keys(consumption, request_days, _DAY_KEY).select(
        *_DAY_KEY,
        *passthrough_cols,
        when(is_valid_time(time), combine_date_time(col("rec_date"), time)).alias(
            "timed"
        ),
        *[coalesce(measure, lit(0.0)).alias(measure) for measure in READING_MEASURES],
    )
    replayed = salted_join(
        request_days,
        records,
        _DAY_KEY,
        REQUESTS_PER_SALT,
        RECORDS_PER_SALT,
        tasks=num_tasks,
    )
    # Prevent predicate pushdown: a plain filter would reach the scan and parse every record's time.
    readings = select_without_inlining(
        replayed, replayed.columns, {"reading_ts": col("timed")}
    )
    return readings.filter(col("reading_ts").isNotNull()).select(
        "request_id", *passthrough_cols, *EVENT_TYPES
    )


def diff_replays(requests: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the events ``added``, ``removed`` or ``changed`` between two versions of the records.

    ``origin`` and ``origin_id`` identify a record. Each row has the old event's timestamp as
    ``old_ts`` and the new event's values. Records whose events are unchanged are omitted.
    """
    record_key = ["origin", "origin_id"]
    versions = before.withColumn("is_new", lit(False)).unionByName(
        after.withColumn("is_new", lit(True))
    )
    event = struct("reading_ts", *READING_MEASURES)
    old = col("old")
    new = col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        replay_readings(requests, materialise(versions), [*record_key, "is_new"])
        .groupBy("request_id", *record_key, "meter_id")
        .agg(
            F.max(when(~col("is_new"), event)).alias("old"),
            F.max(when(col("is_new"), event)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumns({"change_kind": change_kind, "old_ts": old["reading_ts"]})
        .select("request_id", *record_key, "meter_id", "change_kind", "old_ts", "new.*")
    )


def count_replays(requests: DataFrame, consumption: DataFrame) -> DataFrame:
    """Count published, dropped and zero-filled records per request, using daily dataset counts."""
    is_published = is_valid_time(col("rec_time"))
    has_null_measure = reduce(
        or_, (col(measure).isNull() for measure in READING_MEASURES)
    )
    conditions = {
        "records_published": is_published,
        "records_dropped": ~is_published,
        "records_filled": is_published & has_null_measure,
    }
    requested_records = prefilter_by_keys(consumption, requests, ["dataset_id"])
    daily_counts = requested_records.groupBy(*_DAY_KEY).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return (
        join_date_ranges(
            resolve_replay_ranges(requests), daily_counts, *_DAY_KEY, "left"
        )
        .groupBy(
            "request_id",
            "status",
            col("first_day").alias("range_start"),
            col("last_day").alias("range_end"),
        )
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in conditions])
    )
