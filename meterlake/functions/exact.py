"""Deterministic sums and means that are independent of Spark's aggregation order.

Floating-point rounding error varies with partitioning, which is enough to change the fourth
decimal or the outcome of a tie between two hours. Published metrics are therefore summed in
fixed-point arithmetic, as integer millionths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    floor,
    lit,
    shiftright,
    struct,
    when,
)

_MILLION = 1_000_000
_LOW_BITS = 20


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def sum_millionths(column_name: str) -> Column:
    """Return the exact sum of a column in millionths, rounding each value to six decimals first.

    High and low bits are summed separately, so the aggregate uses fast 64-bit arithmetic without
    overflowing, even over trillions of rows.
    """
    scaled = col(column_name) * _MILLION
    millionths = when(scaled < 0, ceil(scaled - 0.5)).otherwise(floor(scaled + 0.5))
    high_sum = F.sum(shiftright(millionths, _LOW_BITS))
    low_sum = F.sum(millionths.bitwiseAND((1 << _LOW_BITS) - 1))
    return high_sum.cast("decimal(19,0)") * (1 << _LOW_BITS) + low_sum


def round_millionths(millionths: Column, count: Column | int = 1) -> Column:
    """Convert ``millionths / count`` to base units, rounded half away from zero to four decimals."""
    divisor = lit(count).cast("bigint") * 100
    magnitude = _div(F.abs(millionths) * 2 + divisor, divisor * 2)
    return when(millionths < 0, -magnitude).otherwise(magnitude) / 10_000.0


def mean_sort_key(millionths: Column, count: Column) -> Column:
    """Return a sort key that orders by exact mean. Equal means produce equal keys."""
    fraction = (millionths % count).cast("double") / count
    return struct(_div(millionths, count).alias("whole"), fraction.alias("fraction"))
