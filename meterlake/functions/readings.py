"""Column expressions and aggregations for meter readings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hour, try_divide

from meterlake.schemas import ENERGY_COLUMNS, POWER, READING_MEASURES, SUB_METERS

# Valid supply voltage range: 230 V plus or minus 10%.
MIN_VOLTAGE = 207
MAX_VOLTAGE = 253
# Minimum Wh per minute for a sub-metered appliance to count as running.
APPLIANCE_ON_WH = 5
# Conversion factor from Wh per minute to kW.
KW_PER_WH = 0.06
# Rounding tolerance: half the resolution at which meters report power.
_POWER_TOLERANCE_KW = 0.0005


def reading_day() -> Column:
    """Return the calendar day of a reading."""
    return col("reading_ts").cast("date").alias("reading_day")


def hour_of_day() -> Column:
    """Return the hour of a reading, 0 to 23."""
    return hour("reading_ts").alias("hour_of_day")


def is_zero_filled() -> Column:
    """Check whether every measure is 0, which is how a replay encodes a record with no values."""
    return reduce(and_, (col(measure) == 0 for measure in READING_MEASURES))


def sub_meters_exceed_total() -> Column:
    """Check whether the combined sub-meter load exceeds the total household power."""
    kitchen, laundry, heater = map(col, SUB_METERS.values())
    return KW_PER_WH * (kitchen + laundry + heater) - col(POWER) > _POWER_TOLERANCE_KW


def samples() -> Column:
    """Return the row count aggregation."""
    return F.count("*").alias("samples")


def energy_aggs() -> list[Column]:
    """Return aggregations for the total Wh used in each sub-metered category."""
    return [
        F.sum(column).alias(f"{category}_wh") for category, column in SUB_METERS.items()
    ]


def rollup_aggs() -> list[Column]:
    """Return the aggregations stored in the daily rollup."""
    return [
        avg(POWER).alias("avg_power"),
        F.max(POWER).alias("peak_power"),
        *energy_aggs(),
        samples(),
    ]


def weighted_avg_power() -> Column:
    """Return the average power across pre-aggregated rows, weighted by sample count."""
    weighted_sum = F.sum(col("avg_power") * col("samples"))
    return try_divide(weighted_sum, F.sum("samples")).alias("avg_power")


def merged_power_aggs() -> list[Column]:
    """Return the average power, peak power and sample count across pre-aggregated rows."""
    peak = F.max("peak_power").alias("peak_power")
    count = F.sum("samples").alias("samples")
    return [weighted_avg_power(), peak, count]


def merged_rollup_aggs() -> list[Column]:
    """Return aggregations that merge rollup rows into metrics for all underlying readings."""
    mean, peak, count = merged_power_aggs()
    return [mean, peak, *[F.sum(name).alias(name) for name in ENERGY_COLUMNS], count]
