"""The daily rollup: mean and peak power, energy per category and sample count per meter and day.

All readings count, including duplicates, zeros and those from unregistered meters. Values are not
rounded.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, struct, when

from meterlake.functions.readings import reading_day, rollup_aggs
from meterlake.operators.joins import prefilter_by_keys
from meterlake.schemas import ANALYTICS_DAILY, ENERGY_COLUMNS, EVENT_TYPES

KEY = list(ANALYTICS_DAILY.key)
METRIC_COLUMNS = ("avg_power", "peak_power", *ENERGY_COLUMNS)
DRIFT_TOLERANCE = 1e-6


def roll_up(readings: DataFrame) -> DataFrame:
    """Aggregate readings by meter and day."""
    return readings.groupBy("meter_id", reading_day()).agg(*rollup_aggs())


def roll_up_affected_days(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Aggregate ``existing`` and ``new`` readings for the meter-days that have a new reading."""
    existing, new = (
        df.select(*EVENT_TYPES, reading_day(), lit(is_new).alias("is_new"))
        for df, is_new in ((existing, False), (new, True))
    )
    combined = prefilter_by_keys(existing, new, KEY).unionByName(new)
    metrics = combined.groupBy(*KEY).agg(
        *rollup_aggs(), bool_or("is_new").alias("is_touched")
    )
    return metrics.filter("is_touched").drop("is_touched")


def roll_up_after_deletes(readings: DataFrame, to_delete: DataFrame) -> DataFrame:
    """Recompute the meter-days affected by ``to_delete`` from their remaining readings."""
    delete_counts = to_delete.groupBy("meter_id", reading_day()).agg(
        count("*").alias("deleted")
    )
    affected = prefilter_by_keys(
        readings.select("*", reading_day()), delete_counts, KEY
    )
    remaining = affected.join(to_delete, "reading_id", "left_anti")
    return delete_counts.join(roll_up(remaining), KEY, "left").fillna({"samples": 0})


def summarise_rollup(rollup: DataFrame) -> DataFrame:
    """Return one row with the rollup's row and meter counts, date range and last compute time."""
    return rollup.agg(
        count("*").alias("aggregate_rows"),
        count_distinct("meter_id").alias("meter_count"),
        F.min("reading_day").alias("first_day"),
        F.max("reading_day").alias("last_day"),
        F.max("computed_at").alias("last_computed_at"),
    )


def find_drift(readings: DataFrame, rollup: DataFrame) -> DataFrame:
    """Return the meter-days whose stored rollup row is ``missing``, ``stale`` or an ``orphan``."""
    metrics = struct(*METRIC_COLUMNS, "samples")
    stored, fresh = col("stored"), col("fresh")
    joined = rollup.select(*KEY, metrics.alias("stored")).join(
        roll_up(readings).select(*KEY, metrics.alias("fresh")), KEY, "full"
    )
    exceeds_tolerance = reduce(
        or_,
        (
            F.abs(stored[name] - fresh[name]) > DRIFT_TOLERANCE
            for name in METRIC_COLUMNS
        ),
    )
    drift = (
        when(stored.isNull(), "missing")
        .when(fresh.isNull(), "orphan")
        .when((stored["samples"] != fresh["samples"]) | exceeds_tolerance, "stale")
    )
    return joined.select(
        *KEY,
        drift.alias("drift"),
        stored["samples"].alias("stored_samples"),
        fresh["samples"].alias("fresh_samples"),
        stored["avg_power"].alias("stored_avg_power"),
        fresh["avg_power"].alias("fresh_avg_power"),
    ).filter(col("drift").isNotNull())
