"""Filtering, deletion and deduplication of stored readings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from meterlake.errors import NothingFound
from meterlake.operators.joins import lookup_join, prefilter_by_keys
from meterlake.schemas import READING_MEASURES
from meterlake.sources.scratch import materialise

log = logging.getLogger(__name__)

DELETE_OPS = {"delete": "reading_id", "delete_by_meter": "meter_id"}


def filter_by_meter(df: DataFrame, meter_id: int | None) -> DataFrame:
    """Filter to one meter, or return all rows if ``meter_id`` is None. 0 is a valid meter ID."""
    return df if meter_id is None else df.filter(col("meter_id") == meter_id)


def check_not_empty(df: DataFrame, description: str, required: bool) -> DataFrame:
    """If ``df`` is empty, raise ``NothingFound`` when ``required``, otherwise log a warning."""
    if df.isEmpty():
        if required:
            raise NothingFound(f"there are no {description}")
        log.warning("there are no %s", description)
    return df


def find_readings_to_delete(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ID, meter and timestamp of each reading a request deletes, by ID or by meter.

    ``deleted_by`` is the first matching request. Other readings are filtered out at the scan, and
    the result is materialised for reuse.
    """
    columns = ["reading_id", "meter_id", "reading_ts"]
    matches = []
    for op, join_key in DELETE_OPS.items():
        deletes = requests.filter((col("op") == op) & col(join_key).isNotNull())
        first_deletes = deletes.groupBy(join_key).agg(
            F.min("request_id").alias("deleted_by")
        )
        candidates = prefilter_by_keys(readings.select(*columns), deletes, [join_key])
        matches.append(lookup_join(candidates, first_deletes, join_key))
    all_matches = reduce(DataFrame.unionByName, matches)
    return materialise(
        all_matches.groupBy(*columns).agg(F.min("deleted_by").alias("deleted_by"))
    )


def deduplicate_by_timestamp(
    readings: DataFrame, arrival: str = "reading_id", carried: Sequence[str] = ()
) -> DataFrame:
    """Keep the first reading per meter and timestamp, ordered by the ``arrival`` column.

    The reading retains its measures and the ``carried`` columns. ``copies`` is the row count before
    deduplication, and ``conflicting`` indicates whether the duplicates' measures differ.
    """
    has_conflict = reduce(
        or_, (F.min(measure) != F.max(measure) for measure in READING_MEASURES)
    )
    return readings.groupBy("meter_id", "reading_ts").agg(
        F.min(arrival).alias(arrival),
        *[min_by(name, arrival).alias(name) for name in (*READING_MEASURES, *carried)],
        count("*").alias("copies"),
        has_conflict.alias("conflicting"),
    )
