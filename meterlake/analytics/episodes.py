"""Episode detection in meter readings: stuck values, voltage excursions and appliance runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from meterlake.functions.clock import slot_start_micros
from meterlake.functions.readings import APPLIANCE_ON_WH, MAX_VOLTAGE, MIN_VOLTAGE
from meterlake.operators.ordered import OrderedGroups
from meterlake.operators.readings import deduplicate_by_timestamp
from meterlake.operators.runs import RunSpec, find_runs
from meterlake.schemas import POWER, READINGS, SUB_METERS, TIME_ORDER
from meterlake.sources.inputs import read_input
from meterlake.sources.scratch import materialise, materialise_and_count

MIN_STUCK_READINGS = 10
MAX_GAP_MINUTES = 60


def find_stuck_runs(readings: DataFrame) -> DataFrame:
    """Find long runs of identical power and voltage, after deduplicating redelivered readings."""
    series = OrderedGroups.of(readings, ["meter_id"], ["reading_ts"])
    run_specs = {"values": RunSpec(struct(POWER, "voltage"), col(POWER))}
    runs = find_runs(
        deduplicate_by_timestamp(readings),
        series,
        run_specs,
        min_samples=MIN_STUCK_READINGS,
    )
    return runs.select("meter_id", "run_start", "run_end", "samples", "state.*")


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a meter was stuck at a constant power and voltage."""
    return find_stuck_runs(read_input(spark, data_dir, READINGS))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sags and swells: runs of consecutive readings below or above the allowed voltage range.

    A voltage of 0 indicates a missing value, so such readings neither start nor end an episode.
    """
    voltage = col("voltage")
    is_sag = voltage < MIN_VOLTAGE
    is_swell = voltage > MAX_VOLTAGE
    measured = read_input(spark, data_dir, READINGS).filter(voltage != 0)
    with_slots = measured.select(
        "meter_id",
        *TIME_ORDER,
        voltage,
        slot_start_micros("reading_ts", MAX_GAP_MINUTES).alias("slot"),
    )
    # An in-range reading between two nearby excursions shares a time slot with one of them, so the
    # many slots with no excursion can be dropped before sorting.
    excursion_slots = (
        with_slots.filter(is_sag | is_swell).select("meter_id", "slot").distinct()
    )
    candidates, row_count = materialise_and_count(
        with_slots.join(materialise(excursion_slots), ["meter_id", "slot"])
    )

    series = OrderedGroups.of(candidates, ["meter_id"], TIME_ORDER, row_count)
    run_specs = {"band": RunSpec(when(is_sag, "sag").when(is_swell, "swell"), voltage)}
    extreme_voltage = when(col("state") == "sag", col("lowest")).otherwise(
        col("highest")
    )
    return find_runs(candidates, series, run_specs, MAX_GAP_MINUTES).select(
        "first_reading_id",
        "meter_id",
        col("state").alias("kind"),
        col("run_start").alias("episode_start"),
        col("run_end").alias("episode_end"),
        "samples",
        extreme_voltage.alias("extreme_voltage"),
    )


def appliance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of continuous kitchen, laundry or water heater use, with the energy consumed."""
    readings = read_input(spark, data_dir, READINGS)
    series = OrderedGroups.of(readings, ["meter_id"], ["reading_ts"])
    run_specs = {
        category: RunSpec(when(col(column) >= APPLIANCE_ON_WH, True), col(column))
        for category, column in SUB_METERS.items()
    }
    return find_runs(
        deduplicate_by_timestamp(readings), series, run_specs, MAX_GAP_MINUTES
    ).select(
        "meter_id",
        col("track").alias("category"),
        "run_start",
        "run_end",
        "samples",
        col("total").alias("energy_wh"),
    )
