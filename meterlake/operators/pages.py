"""Pagination of ordered tables: a single page, all pages, or a batch of page requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from meterlake.errors import InvalidArgument
from meterlake.functions.readings import reading_day
from meterlake.operators.joins import join_date_ranges, lookup_join
from meterlake.operators.ordered import with_row_number
from meterlake.schemas import READING_COLUMNS, TIME_ORDER
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialise, materialise_and_count

DEFAULT_PAGE_SIZE = 1_000
MAX_PAGE_SIZE = 100_000
_FLEET = "fleet"


def _check_page_size(page_size: int) -> None:
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise InvalidArgument(
            f"a page holds 1 to {MAX_PAGE_SIZE} rows, not {page_size}"
        )


def get_page(
    df: DataFrame, order: Sequence[str], limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return up to ``limit`` rows sorted by ``order``, skipping the first ``offset`` rows."""
    _check_page_size(limit)
    if offset < 0:
        raise InvalidArgument(f"the offset can't be negative, but is {offset}")
    if offset <= MAX_PAGE_SIZE:
        return df.orderBy(*order).offset(offset).limit(limit)
    # Spark's built-in offset would shuffle all skipped rows to a single task.
    numbered = with_row_number(df, [], order, "position")
    page = numbered.filter(col("position").between(offset + 1, offset + limit))
    return page.drop("position").orderBy(*order)


def with_page_numbers(
    df: DataFrame, order: Sequence[str], page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Add each row's ``page_no`` and its ``row_no`` within that page, both 1-based."""
    _check_page_size(page_size)
    row_index = col("position") - 1
    page_columns = {
        "page_no": call_function("div", row_index, lit(page_size)) + 1,
        "row_no": (row_index % page_size + 1).cast("int"),
    }
    return (
        with_row_number(df, [], order, "position")
        .withColumns(page_columns)
        .drop("position")
    )


def get_requested_pages(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings on each requested page, with ``request_id`` and ``row_no``.

    A request has a ``meter_id`` (null for all meters), ``first_day``, ``last_day``, ``page_limit``
    and ``page_offset``. Daily row counts determine which days and positions a page covers.
    Only those days are sorted, and only once regardless of how many requests share them.
    """
    slices = materialise(_get_day_slices(requests, readings))
    with_day = readings.select(*READING_COLUMNS, reading_day())
    meter_days = slices.select("meter_id", "reading_day", "scope").distinct()
    # Safe to broadcast: the fleet scope has at most one row per day, regardless of input size.
    fleet_days = broadcast(meter_days.filter(col("scope") == _FLEET).drop("meter_id"))
    candidates, row_count = materialise_and_count(
        lookup_join(with_day, meter_days, ["meter_id", "reading_day"]).unionByName(
            with_day.join(fleet_days, "reading_day")
        )
    )
    ranked = with_row_number(
        candidates, ["scope", "reading_day"], TIME_ORDER, "position", row_count
    )
    repartitioned = slices.drop("meter_id").repartition(
        shuffle_partitions(slices.sparkSession), "request_id"
    )
    requested_positions = repartitioned.withColumn(
        "position", explode(sequence("first", "last"))
    )
    row_no = (col("position") - col("skip")).cast("int").alias("row_no")
    # Spark underestimates exploded rows. An outer join keeps it from broadcasting them.
    pages = requested_positions.join(
        ranked, ["scope", "reading_day", "position"], "left"
    )
    return pages.select("request_id", row_no, *READING_COLUMNS)


def _get_day_slices(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` position within each day that a requested page covers."""
    scope = coalesce(col("meter_id").cast("string"), lit(_FLEET))
    daily_counts = (
        readings.groupBy("meter_id", reading_day())
        .count()
        .withColumn("scope", explode(array(scope, lit(_FLEET))))
        .groupBy("scope", "reading_day")
        .agg(F.sum("count").alias("count"))
    )
    request_days = join_date_ranges(
        requests.withColumn("scope", scope), daily_counts, "scope", "reading_day"
    )
    running_count = F.sum("count").over(
        Window.partitionBy("request_id").orderBy("reading_day")
    )
    offset_in_day = col("page_offset") - (running_count - col("count"))
    return request_days.select(
        "request_id",
        "meter_id",
        "scope",
        "reading_day",
        offset_in_day.alias("skip"),
        greatest(offset_in_day + 1, lit(1)).alias("first"),
        least(offset_in_day + col("page_limit"), "count").alias("last"),
    ).filter(col("first") <= col("last"))
