"""Helpers that ensure expensive expressions are evaluated only once per row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def with_value(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` references it repeatedly."""
    return transform(array(value), fn)[0]


def select_without_inlining(
    df: DataFrame, passthrough_cols: Sequence[str], derived_cols: Mapping[str, Column]
) -> DataFrame:
    """Select ``passthrough_cols`` and ``derived_cols``, evaluating the latter only once per row.

    Predicate pushdown inlines a projection's expressions into filters, which would re-parse a
    string for every predicate on it. The generator acts as a barrier to that pushdown.
    """
    derived_struct = struct(
        *[column.alias(name) for name, column in derived_cols.items()]
    )
    return df.select(*passthrough_cols, derived_struct.alias("_row")).select(
        *passthrough_cols, inline(array("_row"))
    )
