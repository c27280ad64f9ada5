"""Column expressions for tokenizing text into words and shingles."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern``, or an empty array for null text."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if ``count`` is less than one."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingles(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each ``width``-word shingle; shorter input is one null-padded shingle.

    ``words`` is evaluated for every element, so it must be a column or a lambda variable.
    """
    count = least(size(words), greatest(size(words) - width + 1, lit(1)))
    return transform(
        index_range(count),
        lambda start: combine(*[get(words, start + k) for k in range(width)]),
    )


def joined(*words: Column) -> Column:
    """Concatenate the non-null words with single spaces."""
    return concat_ws(" ", *words)


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array of ``element_type``, sent to Spark in one call regardless of length.

    Avoid it in loops over a text: for rows embedded in the plan, Spark rebuilds it on every use.
    """
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
