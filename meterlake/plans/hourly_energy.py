"""Build a gap-filled hourly energy series per meter for billing and settlement.

Readings are validated, deduplicated and averaged per hour before any window function runs, so
``DATA_WINDOW`` bounds the rows sorted per meter, regardless of how many readings it sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from meterlake.days import DATA_WINDOW
from meterlake.functions.clock import MICROS_PER_MINUTE, from_micros, to_micros
from meterlake.functions.readings import is_zero_filled, samples
from meterlake.operators.readings import deduplicate_by_timestamp
from meterlake.schemas import POWER, READING_COLUMNS, READINGS, TableSpec
from meterlake.sources.lake import Lake

HOURLY_ENERGY = TableSpec(
    "hourly_energy",
    {
        "meter_id": "bigint",
        "hour_start": "timestamp_ntz",
        "samples": "bigint",
        "basis": "string",
        "energy_kwh": "double",
    },
    key=("meter_id", "hour_start"),
    day="hour_start",
    sort=("meter_id", "hour_start"),
)
MAX_INTERPOLATED_HOURS = 2
_MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def rejection_reason() -> Column:
    """Return the reason a reading is not billable, or null if it is valid."""
    return (
        when(~DATA_WINDOW.holds_time(), "out_of_window")
        .when(is_zero_filled(), "zero_filled")
        .when(col(POWER) < 0, "negative_power")
    )


def hourly_energy(readings: DataFrame) -> DataFrame:
    """Return energy and its ``basis`` for each hour from a meter's first to last valid reading.

    Short gaps are linearly ``interpolated``. Longer gaps use the meter's ``profile`` for that hour
    of day, falling back to its overall ``average``. Estimates use ``measured`` hours only.
    """
    hour, kwh = col("hour"), col("kwh")
    hour_index = call_function("div", to_micros("reading_ts"), lit(_MICROS_PER_HOUR))
    meter_window = Window.partitionBy("meter_id").orderBy("measured_hour")
    measured = (
        deduplicate_by_timestamp(readings.filter(rejection_reason().isNull()))
        .groupBy("meter_id", hour_index.alias("measured_hour"))
        .agg(samples(), avg(POWER).alias("kwh"))
        .withColumn("next_kwh", lead(kwh).over(meter_window))
        .withColumn(
            "span", lead("measured_hour").over(meter_window) - col("measured_hour")
        )
    )

    # Explode each measured hour into its own row plus one per missing hour that follows it.
    step = col("step")
    span = coalesce("span", lit(1))
    hours = measured.withColumn("step", explode(sequence(lit(0), span - 1)))
    avg_measured_kwh = avg(when(step == 0, kwh))
    profile_kwh = avg_measured_kwh.over(Window.partitionBy("meter_id", hour % 24))
    interpolated_kwh = kwh + (col("next_kwh") - kwh) * step / span
    estimate = (
        when(step == 0, _estimate_struct("measured", kwh))
        .when(
            span <= MAX_INTERPOLATED_HOURS + 1,
            _estimate_struct("interpolated", interpolated_kwh),
        )
        .when(profile_kwh.isNotNull(), _estimate_struct("profile", profile_kwh))
        .otherwise(
            _estimate_struct(
                "average", avg_measured_kwh.over(Window.partitionBy("meter_id"))
            )
        )
    )
    estimated = hours.withColumn("hour", col("measured_hour") + step).withColumn(
        "it", estimate
    )
    return estimated.select(
        "meter_id",
        from_micros(hour * _MICROS_PER_HOUR).alias("hour_start"),
        when(step == 0, col("samples")).otherwise(0).alias("samples"),
        "it.*",
    )


def build_hourly_energy(lake: Lake) -> int:
    """Rebuild ``hourly_energy`` from all readings, and report each rejected one with its cause."""
    readings = lake.table(READINGS).read()
    validated = readings.select(*READING_COLUMNS, rejection_reason().alias("cause"))
    lake.save_report("rejected_readings", validated.filter(col("cause").isNotNull()))
    return lake.table(HOURLY_ENERGY).overwrite(hourly_energy(readings))


def validated_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly kWh per meter, with estimated hours flagged."""
    lake = Lake.working_copy(spark, data_dir, READINGS)
    build_hourly_energy(lake)
    return lake.table(HOURLY_ENERGY).read()


def _estimate_struct(basis: str, energy: Column) -> Column:
    return struct(lit(basis).alias("basis"), energy.alias("energy_kwh"))
