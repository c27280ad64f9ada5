"""Date and time parsing and formatting. Unparseable strings become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    when,
)

from meterlake.functions.text import is_blank, parse_if_matches

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DAY_FIRST_DATE = r"[0-9]{1,2}/[0-9]{1,2}/(?:(?!0000)[0-9]{4}|[0-9]{2})"
_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_ZONE = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
ISO_TIMESTAMP = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
# Two-digit years at or above the pivot map to the 1900s, and those below it to the 2000s.
_TWO_DIGIT_YEAR_PIVOT = "69"


def iso_date(text: Column) -> Column:
    """Parse a ``YYYY-M-D`` date, rejecting any leading or trailing characters."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def is_invalid_date(text: Column) -> Column:
    """Return whether ``text`` is non-blank and not a valid ISO date."""
    return ~is_blank(text) & iso_date(text).isNull()


def _day_first_to_iso(text: Column) -> Column:
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    century = (
        when(length(year) == 4, "")
        .when(year >= _TWO_DIGIT_YEAR_PIVOT, "19")
        .otherwise("20")
    )
    return concat_ws("-", concat(century, year), month, day)


def parse_day_first_date(text: Column) -> Column:
    """Parse a ``D/M/YYYY`` or ``D/M/YY`` date, ignoring padding."""
    return parse_if_matches(text, _DAY_FIRST_DATE, _day_first_to_iso).try_cast("date")


def flexible_date(text: Column) -> Column:
    """Parse an ISO or day-first date, ignoring padding."""
    parsed_iso = parse_if_matches(text, _ISO_DATE).try_cast("date")
    return when(text.contains("/"), parse_day_first_date(text)).otherwise(parsed_iso)


def combine_date_time(day: Column, time_text: Column) -> Column:
    """Combine ``day`` and an ``H:M:S`` string into a timestamp, ignoring padding."""
    parsed_time = parse_if_matches(time_text, _TIME)
    return concat(day.cast("string"), lit(" "), parsed_time).cast("timestamp_ntz")


def is_valid_time(time_text: Column) -> Column:
    """Return whether ``combine_date_time`` can parse ``time_text``."""
    return parse_if_matches(time_text, _TIME).isNotNull()


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with up to microsecond precision, ignoring any time zone suffix."""
    wall_clock = regexp_extract(text, rf"\A({ISO_TIMESTAMP})(?:{_ZONE})?\z", 1)
    return when(wall_clock != "", wall_clock.try_cast("timestamp_ntz"))


def iso_timestamp_text(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, with six fractional digits if non-zero."""
    text = replace(moment.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def format_day_first_date(day: Column) -> Column:
    """Format a date as ``D/M/YYYY``, without zero-padding the day or month."""
    return concat_ws("/", F.day(day), F.month(day), lpad(F.year(day), 4, "0"))
