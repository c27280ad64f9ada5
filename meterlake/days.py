"""Inclusive date ranges parsed from job arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake.errors import InvalidArgument
from meterlake.functions.clock import day_literal, timestamp_literal
from meterlake.schemas import TableSpec

_ISO_FORMATS = ("%Y-%m-%d",)
_FLEXIBLE_FORMATS = ("%Y-%m-%d", "%d/%m/%Y", "%d/%m/%y")


def _parse_day(text: str, formats: tuple[str, ...]) -> date:
    for pattern in formats:
        try:
            return datetime.strptime(text, pattern).date()
        except ValueError:
            pass
    raise InvalidArgument(f"{text!r} is not a date of the form {' or '.join(formats)}")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, unbounded by default."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def from_iso(cls, start: str | None = None, end: str | None = None) -> DayRange:
        """Parse ISO bounds for readings. A missing bound is open; an inverted range is empty."""
        return cls(
            _parse_day(start, _ISO_FORMATS) if start else date.min,
            _parse_day(end, _ISO_FORMATS) if end else date.max,
        )

    @classmethod
    def from_flexible(
        cls, start: str | None = None, end: str | None = None
    ) -> DayRange:
        """Parse ISO or day-first bounds for dataset records. Require both, in order, or neither."""
        if start is None and end is None:
            return cls()
        if start is None or end is None:
            raise InvalidArgument("give both a start and an end date, or neither")
        day_range = cls(
            *(_parse_day(text.strip(), _FLEXIBLE_FORMATS) for text in (start, end))
        )
        if day_range.first > day_range.last:
            raise InvalidArgument(
                f"the start {day_range.first} is after the end {day_range.last}"
            )
        return day_range

    def holds_day(self, day: Column | str) -> Column:
        """Return a predicate matching dates in the range."""
        day = col(day) if isinstance(day, str) else day
        return day.between(day_literal(self.first), day_literal(self.last))

    def holds_time(self, column_name: str = "reading_ts") -> Column:
        """Return a predicate matching timestamps in the range, including all of the last day."""
        return col(column_name).between(
            timestamp_literal(datetime.combine(self.first, time.min)),
            timestamp_literal(datetime.combine(self.last, time.max)),
        )

    def holds_row(self, spec: TableSpec) -> Column:
        """Return a range predicate on the table's date or timestamp column."""
        is_date = spec.types[spec.day] == "date"
        return self.holds_day(spec.day) if is_date else self.holds_time(spec.day)

    def __contains__(self, iso_day: str) -> bool:
        return self.first.isoformat() <= iso_day <= self.last.isoformat()

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"


def merge_day_ranges(requests: DataFrame) -> list[DayRange]:
    """Merge overlapping or adjacent ``first_day`` to ``last_day`` ranges into a sorted list.

    Collects one row per distinct start date, so driver memory doesn't scale with request count.
    """
    ranges_df = (
        requests.filter("first_day <= last_day")
        .groupBy("first_day")
        .agg(F.max("last_day"))
    )
    merged: list[DayRange] = []
    for first, last in sorted(ranges_df.collect()):
        if merged and (first - merged[-1].last).days <= 1:
            merged[-1] = DayRange(merged[-1].first, max(merged[-1].last, last))
        else:
            merged.append(DayRange(first, last))
    return merged


ALL_DAYS = DayRange()
# The period covered by the household datasets. Dates outside it indicate an incorrect clock.
DATA_WINDOW = DayRange(date(2007, 1, 1), date(2007, 6, 30))
