"""Column expressions for trimming strings and parsing numbers and CSV fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_SPACE = r"\p{IsWhite_Space}"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_QUOTED = r'"((?:[^"]++|"")*+)"?+'


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or empty."""
    return text.isNull() | (text == "")


def parse_if_matches(
    text: Column, pattern: str, convert: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Trim ``text`` and convert it if it fully matches ``pattern``; otherwise return null.

    Most values have no surrounding whitespace, so a fast path skips the trim.
    """
    is_exact_match = text.rlike(rf"\A(?:{pattern})\z")
    is_padded_match = text.rlike(rf"\A{_SPACE}*+(?:{pattern}){_SPACE}*+\z")
    return when(is_exact_match, convert(text)).when(
        is_padded_match, convert(trimmed(text))
    )


def number(text: Column) -> Column:
    """Parse a decimal as a double. Other input, including ``?``, ``NaN`` and ``2.5d``, is null."""
    return parse_if_matches(text, _DECIMAL).cast("double")


def whole_number(text: Column) -> Column:
    """Parse an integral value (``17``, ``17.0``) as a bigint; null if invalid or out of range."""
    decimal_value = parse_if_matches(text, _DECIMAL).try_cast("decimal(38,19)")
    return when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields.

    A field that starts with a double quote extends to its closing quote or to the end of the line.
    Within it, ``""`` is an escaped quote.
    """

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, rf"(?s)\A{_QUOTED}(.*)", group) for group in (1, 2)
        )
        content = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), content).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",((?:{_QUOTED})?+[^,]*+)"), 1
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )
