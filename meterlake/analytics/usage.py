"""Household consumption by day, hour of day and category, computed for all meters at once.

All readings are included, even duplicates, zeros and readings from unregistered meters. Meters
without readings are omitted rather than zero-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from meterlake.days import DATA_WINDOW, DayRange
from meterlake.functions.clock import is_weekend, month_start
from meterlake.functions.exact import round_millionths, mean_sort_key, sum_millionths
from meterlake.functions.readings import hour_of_day, reading_day, samples
from meterlake.operators.readings import check_not_empty, filter_by_meter
from meterlake.schemas import POWER, READINGS, SUB_METERS
from meterlake.sources.inputs import read_input

FIRST_DAY = DATA_WINDOW.first.isoformat()
LAST_DAY = DATA_WINDOW.last.isoformat()
WH_PER_KW_MINUTE = 1000 / 60


def compute_daily_averages(readings: DataFrame) -> DataFrame:
    """Compute mean power per meter and day, rounded to four decimals."""
    mean = round_millionths(sum_millionths(POWER), count("*"))
    return readings.groupBy("meter_id", reading_day()).agg(mean.alias("avg_power"))


def hourly_aggs() -> list[Column]:
    """Return the hourly aggregate expressions required by ``select_peak_hour``."""
    return [
        sum_millionths(POWER).alias("power"),
        samples(),
        F.min("reading_ts").alias("first_ts"),
    ]


def select_peak_hour(
    hours: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Select the ``hour_of_day`` with the highest exact mean per key from ``hourly_aggs`` output.

    Ties are broken by earliest reading. ``extra_aggs`` are additional aggregates to include.
    """
    rank = mean_sort_key(-col("power"), col("samples")).alias("rank")
    candidate = struct(rank, "first_ts", "hour_of_day", "power", "samples")
    extra_columns = [column.alias(name) for name, column in extra_aggs.items()]
    peak_df = hours.groupBy(*keys).agg(F.min(candidate).alias("best"), *extra_columns)
    return peak_df.select(
        *keys,
        col("best.hour_of_day").alias("peak_hour"),
        round_millionths(col("best.power"), col("best.samples")).alias("avg_power"),
        *extra_aggs,
    )


def peak_hour_by_meter(readings: DataFrame) -> DataFrame:
    """Return each meter's hour of day with the highest mean power across all given readings."""
    return select_peak_hour(
        readings.groupBy("meter_id", hour_of_day()).agg(*hourly_aggs()), ["meter_id"]
    )


def energy_by_category(readings: DataFrame) -> DataFrame:
    """Sum energy in Wh per meter and sub-metered category, rounded to four decimals."""
    totals = [
        round_millionths(sum_millionths(column)).alias(name)
        for name, column in SUB_METERS.items()
    ]
    return readings.groupBy("meter_id").agg(*totals)


def load_readings(
    spark: SparkSession,
    data_dir: str,
    start: str | None,
    end: str | None,
    meter_id: int | None,
    required: bool,
) -> DataFrame:
    """Load readings for the dates ``start`` to ``end`` inclusive, optionally filtered by meter.

    An empty result raises ``NothingFound`` if ``required`` is true and is logged otherwise.
    """
    day_range = DayRange.from_iso(start, end)
    readings = filter_by_meter(
        read_input(spark, data_dir, READINGS, day_range), meter_id
    )
    meter_label = "any meter" if meter_id is None else f"meter {meter_id}"
    return check_not_empty(
        readings, f"readings of {meter_label} from {day_range}", required
    )


def daily_averages(
    spark: SparkSession,
    data_dir: str,
    start: str | None = FIRST_DAY,
    end: str | None = LAST_DAY,
    meter_id: int | None = None,
    required: bool = False,
) -> DataFrame:
    """Return daily mean power per meter, ordered by meter and day."""
    readings = load_readings(spark, data_dir, start, end, meter_id, required)
    return compute_daily_averages(readings).orderBy("meter_id", "reading_day")


def peak_hour(
    spark: SparkSession,
    data_dir: str,
    start: str | None = FIRST_DAY,
    end: str | None = LAST_DAY,
    meter_id: int | None = None,
    required: bool = False,
) -> DataFrame:
    """Return each meter's hour of day with the highest mean power."""
    return peak_hour_by_meter(
        load_readings(spark, data_dir, start, end, meter_id, required)
    )


def category_totals(
    spark: SparkSession,
    data_dir: str,
    start: str | None = FIRST_DAY,
    end: str | None = LAST_DAY,
    meter_id: int | None = None,
    required: bool = False,
) -> DataFrame:
    """Return each meter's energy totals for kitchen, laundry, and water heater/air conditioning."""
    return energy_by_category(
        load_readings(spark, data_dir, start, end, meter_id, required)
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's overall, weekday and weekend mean power by hour of day."""
    power = col(POWER)
    on_weekend = col("on_weekend")
    return (
        read_input(spark, data_dir, READINGS, DATA_WINDOW)
        .withColumn("on_weekend", is_weekend(reading_day()))
        .groupBy("meter_id", hour_of_day())
        .agg(
            samples(),
            avg(power).alias("avg_power"),
            avg(when(~on_weekend, power)).alias("weekday_power"),
            avg(when(on_weekend, power)).alias("weekend_power"),
        )
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's monthly energy into the three sub-metered categories and ``other``."""
    total = col("total_wh")
    monthly_df = (
        read_input(spark, data_dir, READINGS)
        .groupBy("meter_id", month_start(reading_day()).alias("month_start"))
        .agg(
            (F.sum(POWER) * WH_PER_KW_MINUTE).alias("total_wh"),
            *[F.sum(column).alias(name) for name, column in SUB_METERS.items()],
        )
        .withColumn("other", total - sum(map(col, SUB_METERS)))
    )
    unpivoted_df = monthly_df.unpivot(
        ["meter_id", "month_start", "total_wh"],
        [*SUB_METERS, "other"],
        "category",
        "energy_wh",
    )
    share = when(total > 0, col("energy_wh") / total)
    return unpivoted_df.withColumn("energy_share", share).drop("total_wh")
