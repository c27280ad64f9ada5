"""Parse numbered CSV lines into typed consumption records.

Blank lines are skipped, and the first non-blank line of a file is its header. The nine required
columns are matched by case-sensitive name, in any order; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    ltrim,
    nullif,
    shiftright,
    size,
    struct,
    when,
)

from meterlake.functions.dates import flexible_date
from meterlake.functions.once import select_without_inlining
from meterlake.functions.text import csv_fields, number
from meterlake.operators.joins import lookup_join
from meterlake.operators.ordered import OrderedGroups, sum_before
from meterlake.schemas import CONSUMPTION, RECORD_FIELDS, RECORD_MEASURES

MAX_TIME_LENGTH = 20
MISSING_MARK = "?"
# Headers are joined per chunk of 2**16 lines to distribute a large file across many tasks.
_CHUNK_BITS = 16


def _resolve_header_positions(lines: DataFrame) -> DataFrame:
    """Return the header positions of the required columns for each chunk of each file."""
    candidate = when(~col("is_blank"), struct("line_no", "line_text"))
    first_lines = lines.groupBy("dataset_id", "stretch").agg(
        F.min(candidate).alias("first")
    )
    header = F.min("first").over(Window.partitionBy("dataset_id"))
    headers = first_lines.withColumn("header", header).withColumn(
        "names", csv_fields(col("header.line_text"))
    )
    positions = {
        column: coalesce(array_position("names", field), lit(0)).cast("int")
        for column, field in RECORD_FIELDS.items()
    }
    missing = [
        when(positions[column] == 0, field) for column, field in RECORD_FIELDS.items()
    ]
    return headers.select(
        "dataset_id",
        "stretch",
        col("header.line_no").alias("header_line"),
        size("names").alias("width"),
        nullif(concat_ws(",", *missing), lit("")).alias("missing_columns"),
        *[
            (position - 1).alias(f"{column}_place")
            for column, position in positions.items()
        ],
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's header.

    ``is_data`` flags non-blank lines after the header. For those, ``problem`` holds the validation
    error, if any. A non-numeric measure becomes null and is not treated as an error.
    """
    chunked = lines.withColumns(
        {
            "stretch": shiftright("line_no", _CHUNK_BITS),
            "is_blank": ltrim("line_text") == "",
        }
    )
    tokenised = chunked.join(
        _resolve_header_positions(chunked), ["dataset_id", "stretch"], "left"
    ).withColumn("fields", csv_fields(col("line_text")))
    raw_values = {
        column: get("fields", col(f"{column}_place")) for column in RECORD_FIELDS
    }
    is_after_header = coalesce(col("line_no") > col("header_line"), lit(False))
    typed = select_without_inlining(
        tokenised,
        ["dataset_id", "line_no", "missing_columns"],
        {
            "is_data": is_after_header & ~col("is_blank"),
            "is_too_wide": size("fields") > col("width"),
            "rec_date": flexible_date(raw_values["rec_date"]),
            "rec_time": coalesce(raw_values["rec_time"], lit("")),
            **{measure: number(raw_values[measure]) for measure in RECORD_MEASURES},
        },
    )
    time = col("rec_time")
    error = (
        when(col("is_too_wide"), "too_many_fields")
        .when(col("rec_date").isNull(), "bad_date")
        .when(
            time.isin("", MISSING_MARK) | (length(time) > MAX_TIME_LENGTH), "bad_time"
        )
    )
    should_validate = col("is_data") & col("missing_columns").isNull()
    return typed.withColumn("problem", when(should_validate, error)).drop("is_too_wide")


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return a status per file from ``parse_lines`` output. One invalid line rejects the file."""
    is_data = col("is_data")
    is_invalid = col("problem").isNotNull()
    is_incomplete = reduce(or_, (col(measure).isNull() for measure in RECORD_MEASURES))
    file_stats = parsed.groupBy("dataset_id", "missing_columns").agg(
        count_if(is_data).alias("data_lines"),
        count_if(is_invalid).alias("bad_lines"),
        F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        count_if(is_data & is_incomplete).alias("incomplete_records"),
        F.min(when(is_data, col("line_no"))).alias("first_line"),
        F.max(when(is_data, col("line_no"))).alias("last_line"),
    )
    status = (
        when(col("missing_columns").isNotNull(), "missing_columns")
        .when(col("data_lines") == 0, "empty")
        .when(col("bad_lines") > 0, "bad_line")
        .otherwise("loadable")
    )
    return file_stats.select(
        "dataset_id",
        status.alias("status"),
        "data_lines",
        "missing_columns",
        when(status == "bad_line", col("bad_lines")).alias("bad_lines"),
        "first_bad_line",
        when(status == "loadable", col("incomplete_records")).alias(
            "incomplete_records"
        ),
        "first_line",
        "last_line",
    )


def to_consumption_records(
    parsed: DataFrame, files: DataFrame, file_count: int, last_id: int
) -> DataFrame:
    """Convert the data lines of ``files`` to consumption records with ids above ``last_id``.

    Each file is allocated an id range the size of its line span, so ids follow line order without
    sorting the lines.
    """
    line_span = col("last_line") - col("first_line") + 1
    id_ranges = OrderedGroups.of(files, [], ["dataset_id"], file_count).running(
        files, ids_before=sum_before(line_span)
    )
    joined = lookup_join(
        parsed.filter("is_data"),
        id_ranges.select("dataset_id", "first_line", "ids_before"),
        "dataset_id",
    )
    record_id = col("line_no") - col("first_line") + col("ids_before") + (last_id + 1)
    return joined.withColumn("record_id", record_id).select(*CONSUMPTION.columns)
