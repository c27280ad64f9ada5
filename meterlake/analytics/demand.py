"""Demand analytics: peak demand, load duration, voltage regression and power factor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    covar_pop,
    explode,
    floor,
    hypot,
    lit,
    min_by,
    rint,
    sequence,
    try_divide,
    var_pop,
    when,
)

from meterlake.functions.clock import (
    MICROS_PER_MINUTE,
    from_micros,
    month_start,
    to_micros,
)
from meterlake.functions.readings import (
    MAX_VOLTAGE,
    MIN_VOLTAGE,
    is_zero_filled,
    reading_day,
    samples,
)
from meterlake.operators.ordered import OrderedGroups, sum_after, sum_before
from meterlake.schemas import CONSUMPTION, POWER, READINGS
from meterlake.sources.inputs import read_input

DEMAND_WINDOW_MICROS = 60 * MICROS_PER_MINUTE
# Demand values within this tolerance of the maximum are treated as ties.
DEMAND_TOLERANCE = 1e-9
LOAD_QUANTILES = {"base_power": 0.05, "median_power": 0.5, "high_power": 0.95}
MIN_FIT_READINGS = 30


def compute_rolling_demand(readings: DataFrame) -> DataFrame:
    """Compute the trailing 60-minute mean power for each meter and timestamp ``at``.

    Meters with many readings are split into blocks, each of which also includes the preceding hour.
    The rolling sum is the difference of two cumulative sums, which takes constant time per row.
    """
    ts_micros = col("at")
    # Multiples of 1/1024 sum exactly, so a spike can't cause precision loss in later running sums.
    quantised = rint(col(POWER) * 1024) / 1024
    with_micros = readings.withColumn("at", to_micros("reading_ts"))
    ts_totals = with_micros.groupBy(
        "meter_id", "at", month_start(reading_day()).alias("month_start")
    ).agg(
        samples(),
        F.sum(quantised).alias("coarse"),
        F.sum(col(POWER) - quantised).alias("fine"),
    )
    series = OrderedGroups.of(with_micros, ["meter_id"], ["at"])
    with_blocks = series.with_block(
        series.with_block(ts_totals, "home"), "reach", ts_micros + DEMAND_WINDOW_MICROS
    )
    replicated = with_blocks.withColumn("block", explode(sequence("home", "reach")))
    block_window = Window.partitionBy("meter_id", "block").orderBy("at")

    def rolling_sum(name: str) -> Column:
        cumulative_sum, expired_sum = (
            F.sum(name).over(block_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (Window.currentRow, -DEMAND_WINDOW_MICROS)
        )
        return cumulative_sum - coalesce(expired_sum, lit(0))

    rolling_sums = replicated.withColumns(
        {name: rolling_sum(name) for name in ("samples", "coarse", "fine")}
    )
    demand = ((col("coarse") + col("fine")) / col("samples")).alias("demand")
    without_overlap = rolling_sums.filter(col("block") == col("home"))
    return without_overlap.select(
        "meter_id", "block", "month_start", "at", "samples", demand
    )


def rolling_demand_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak rolling 60-minute demand per meter and month, and when it first occurred."""
    demand = col("demand")

    def filter_near_max(df: DataFrame, *keys: str) -> DataFrame:
        with_max = df.withColumn(
            "highest", F.max(demand).over(Window.partitionBy(*keys))
        )
        return with_max.filter(demand >= col("highest") - DEMAND_TOLERANCE)

    def select_earliest(df: DataFrame, demand_col: str) -> DataFrame:
        grouped = df.groupBy("meter_id", "month_start", demand_col)
        return grouped.agg(
            F.min("at").alias("at"), min_by("samples", "at").alias("samples")
        )

    # First reduce each block to the distinct demand values within tolerance of its local maximum.
    demands = compute_rolling_demand(read_input(spark, data_dir, READINGS))
    candidates = select_earliest(
        filter_near_max(demands, "meter_id", "block", "month_start"), "demand"
    )
    return select_earliest(
        filter_near_max(candidates, "meter_id", "month_start"), "highest"
    ).select(
        "meter_id",
        "month_start",
        col("highest").alias("peak_demand"),
        from_micros(col("at")).alias("peak_ts"),
        "samples",
    )


def load_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's base, median and high load as exact percentiles, and its load factor.

    Spark's ``percentile`` holds all of a group's values in one task's memory. To avoid that, this
    computes the rank range of each distinct value and selects the values at the target ranks.
    """
    power, count = col(POWER), col("count")
    measured = read_input(spark, data_dir, READINGS).filter(~is_zero_filled())
    ranked = OrderedGroups.of(measured, ["meter_id"], [POWER]).running(
        measured.groupBy("meter_id", POWER).count(),
        below=sum_before(count),
        above=sum_after(count),
    )
    total = col("below") + count + col("above")

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("below") <= rank, power))

    def quantile(q: float) -> Column:
        lower, upper = (
            value_at_rank(round_fn(q * (total - 1))) for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (q * (F.sum(count) - 1) % 1)

    peak = F.max(power)
    return ranked.groupBy("meter_id").agg(
        F.sum(count).alias("samples"),
        *[quantile(q).alias(name) for name, q in LOAD_QUANTILES.items()],
        peak.alias("peak_power"),
        when(peak > 0, F.sum(power * count) / F.sum(count) / peak).alias("load_factor"),
    )


def voltage_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress voltage on power per meter (OLS). A steep slope indicates a weak connection."""
    power, voltage = col(POWER), col("voltage")
    is_constant_voltage = F.min(voltage) == F.max(voltage)
    slope = when(is_constant_voltage, 0.0).otherwise(
        try_divide(covar_pop(power, voltage), var_pop(power))
    )
    r_squared = try_divide(slope * slope * var_pop(power), var_pop(voltage))
    return (
        read_input(spark, data_dir, READINGS)
        .filter(voltage.between(MIN_VOLTAGE, MAX_VOLTAGE) & (power >= 0))
        .groupBy("meter_id")
        .agg(
            samples(),
            (avg(voltage) - slope * avg(power)).alias("idle_voltage"),
            slope.alias("volts_per_kw"),
            when(~is_constant_voltage, r_squared).alias("r_squared"),
            (F.min(power) < F.max(power)).alias("load_varies"),
        )
        .filter((col("samples") >= MIN_FIT_READINGS) & col("load_varies"))
        .drop("load_varies")
    )


def power_factor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active and reactive energy, power factor and peak current per dataset and day."""
    active, reactive = (F.sum(name) / 60 for name in (POWER, "global_reactive_power"))
    return (
        read_input(spark, data_dir, CONSUMPTION)
        .filter(col(POWER).isNotNull() & col("global_reactive_power").isNotNull())
        .groupBy("dataset_id", "rec_date")
        .agg(
            samples(),
            active.alias("active_kwh"),
            reactive.alias("reactive_kvarh"),
            try_divide(active, hypot(active, reactive)).alias("power_factor"),
            F.max("global_intensity").alias("peak_current"),
        )
    )
