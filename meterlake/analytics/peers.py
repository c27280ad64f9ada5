"""Meter similarity: nearest neighbours by load shape, and duplicate meter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from meterlake.functions.readings import hour_of_day, is_zero_filled
from meterlake.operators.neighbours import nearest_neighbours
from meterlake.operators.overlaps import find_overlap_groups
from meterlake.schemas import POWER, READINGS
from meterlake.sources.inputs import read_input

HOURS_PER_DAY = 24
NUM_PEERS = 5
MIN_SHARED_READINGS = 10


def load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's ``shape``: 24 hourly means of measured power divided by ``mean_power``.

    Meters with a missing hour or a non-positive mean are excluded.
    """
    mean_power = col("mean_power")
    return (
        readings.filter(~is_zero_filled())
        .groupBy("meter_id", hour_of_day())
        .agg(avg(POWER).alias("kw"))
        .groupBy("meter_id")
        .agg(sort_array(collect_list(struct("hour_of_day", "kw")))["kw"].alias("hours"))
        .withColumn(
            "mean_power",
            aggregate("hours", lit(0.0), lambda acc, x: acc + x) / HOURS_PER_DAY,
        )
        .filter(
            (size("hours") == HOURS_PER_DAY)
            & (mean_power > 0)
            & (mean_power < float("inf"))
        )
        .select(
            "meter_id",
            "mean_power",
            transform("hours", lambda kw: kw / mean_power).alias("shape"),
        )
    )


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five meters with a similar load shape for each meter, for peer comparison."""
    shapes = load_shapes(read_input(spark, data_dir, READINGS))
    peers = nearest_neighbours(
        shapes.withColumnsRenamed({"meter_id": "id", "shape": "vector"}), NUM_PEERS
    )
    return peers.toDF("meter_id", "peer_no", "peer_id", "shape_distance")


def meter_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters that report the same household's data, so totals can avoid double counting.

    Two meters are linked if at least ten of their readings match on timestamp, power and voltage.
    """
    readings = read_input(spark, data_dir, READINGS).filter(col("voltage") != 0)
    meter_readings = readings.select(
        col("meter_id").alias("owner"), "reading_ts", POWER, "voltage"
    )
    return find_overlap_groups(meter_readings, MIN_SHARED_READINGS).withColumnRenamed(
        "owner", "meter_id"
    )
