"""Rank meters for inspection by their deviation from the fleet baseline.

The baseline is the median and scale of each feature across all meters. Both are estimated from
quantiles, so they are robust to outliers from the faulty meters themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log,
    nullif,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from meterlake.analytics.episodes import find_stuck_runs
from meterlake.days import DATA_WINDOW
from meterlake.functions.readings import (
    MAX_VOLTAGE,
    MIN_VOLTAGE,
    is_zero_filled,
    reading_day,
    samples,
    sub_meters_exceed_total,
    weighted_avg_power,
)
from meterlake.operators.ordered import with_row_number
from meterlake.schemas import ANALYTICS_DAILY, METERS, POWER, READINGS
from meterlake.sources.inputs import read_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialise_and_count

# Minimum scale per feature, needed because many features are exactly 0 for most meters.
TRAITS = {
    "zero_filled": 0.02,
    "negative_power": 0.002,
    "sub_meters_exceed": 0.005,
    "voltage_out_of_band": 0.005,
    "wrong_clock": 0.002,
    "frozen": 0.02,
    "silent_days": 0.05,
    "uneven_rhythm": 0.05,
    "spikes": 0.1,
    "power_level": 0.1,
    "voltage_level": 1.0,
    "change_from_history": 0.1,
}
# The score of a registered meter that has never sent a reading.
SILENT_SCORE = 5.0
# The distance from the 10% to the 90% quantile of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563
_POWER_FLOOR_KW = 0.05


def _log_kw(power: Column) -> Column:
    return log(F.abs(power) + _POWER_FLOOR_KW)


def compute_meter_traits(readings: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compute the ``TRAITS`` features for each meter with readings. Undefined values are null."""
    power = col(POWER)
    voltage = nullif("voltage", lit(0))
    sample_count = col("samples")
    fault_conditions = {
        "zero_filled": is_zero_filled(),
        "negative_power": power < 0,
        "sub_meters_exceed": sub_meters_exceed_total(),
        "voltage_out_of_band": ~voltage.between(MIN_VOLTAGE, MAX_VOLTAGE),
        "wrong_clock": ~DATA_WINDOW.holds_time(),
    }
    daily_stats = readings.groupBy("meter_id", reading_day()).agg(
        samples(),
        *[
            count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ],
        avg(power).alias("avg_power"),
        F.max(power).alias("peak_power"),
        avg(voltage).alias("avg_voltage"),
    )

    is_valid_day = col("wrong_clock") == 0
    day = when(is_valid_day, col("reading_day"))
    day_count = when(is_valid_day, sample_count)
    features = daily_stats.groupBy("meter_id").agg(
        F.sum(sample_count).alias("samples"),
        *[(F.sum(name) / F.sum(sample_count)).alias(name) for name in fault_conditions],
        (1 - count(day) / (date_diff(F.max(day), F.min(day)) + 1)).alias("silent_days"),
        (stddev_pop(day_count) / avg(day_count)).alias("uneven_rhythm"),
        (_log_kw(F.max("peak_power")) - _log_kw(weighted_avg_power())).alias("spikes"),
        _log_kw(weighted_avg_power()).alias("power_level"),
        avg("avg_voltage").alias("voltage_level"),
    )
    history = rollup.groupBy("meter_id").agg(
        _log_kw(weighted_avg_power()).alias("past_level")
    )
    # Exclude runs of zeros: they are missing data, which a separate feature covers.
    stuck_runs = find_stuck_runs(readings).filter((power != 0) | voltage.isNotNull())
    stuck_counts = stuck_runs.groupBy("meter_id").agg(
        F.sum(sample_count).alias("stuck")
    )
    derived_features = {
        "change_from_history": col("power_level") - col("past_level"),
        # The square root makes a few stuck hours detectable in weeks of readings.
        "frozen": sqrt(coalesce("stuck", lit(0)) / sample_count),
    }
    joined = features.join(history, "meter_id", "left").join(
        stuck_counts, "meter_id", "left"
    )
    return joined.withColumns(derived_features).drop("past_level", "stuck")


def fit_baseline(lake: Lake, features: DataFrame) -> dict[str, tuple[float, float]]:
    """Save the feature quantiles and return each median and scale, skipping all-null features."""
    quantiles = features.agg(
        *[percentile_approx(name, [0.1, 0.5, 0.9]).alias(name) for name in TRAITS]
    )
    fitted = (
        lake.save(lake.output_path("models", "normal_meter"), quantiles)
        .first()
        .asDict()
    )
    return {
        name: (deciles[1], max((deciles[2] - deciles[0]) / _DECILE_RANGE, TRAITS[name]))
        for name, deciles in fitted.items()
        if deciles
    }


def score_meters(
    lake: Lake, readings: DataFrame, rollup: DataFrame, meters: DataFrame
) -> DataFrame:
    """Rank every meter that is registered or has readings by descending fault score.

    ``fault_score`` is the Euclidean norm of the features' robust z-scores, and ``main_reason`` is
    the feature that contributes most to it.
    """
    all_meters = compute_meter_traits(readings, rollup).join(
        meters.select("meter_id", "meter_name"), "meter_id", "full"
    )
    features, meter_count = materialise_and_count(all_meters)
    z_scores = {
        name: coalesce(F.abs(col(name) - median) / scale, lit(0.0))
        for name, (median, scale) in fit_baseline(lake, features).items()
    }
    z_scores["no_readings"] = when(col("samples").isNull(), SILENT_SCORE).otherwise(0.0)
    reasons = [
        struct(score.alias("size"), lit(name).alias("name"))
        for name, score in z_scores.items()
    ]
    scored = features.select(
        "meter_id",
        "meter_name",
        coalesce("samples", lit(0)).alias("samples"),
        sqrt(sum(score**2 for score in z_scores.values())).alias("fault_score"),
        array_max(array(*reasons))["name"].alias("main_reason"),
    ).withColumn("urgency", -col("fault_score"))
    ranked = with_row_number(
        scored, [], ["urgency", "meter_id"], "inspection_rank", meter_count
    )
    return ranked.drop("urgency")


def faulty_meter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault score, inspection rank and main reason for every meter."""
    tables = [
        read_input(spark, data_dir, spec)
        for spec in (READINGS, ANALYTICS_DAILY, METERS)
    ]
    return score_meters(Lake.scratch(spark), *tables)
