"""Find runs: maximal sequences of a meter's consecutive readings in one state (gaps and islands).

Partial runs are first computed within each block of a meter's series. Only those at a block
boundary can continue into another block, so only those are grouped per meter and merged.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from meterlake.functions.clock import MICROS_PER_MINUTE, from_micros, to_micros
from meterlake.operators.ordered import BLOCK_COLUMN, OrderedGroups


class RunSpec(NamedTuple):
    """The ``state`` that defines a run and the ``value`` to aggregate. Null states form no run."""

    state: Column
    value: Column


def find_runs(
    readings: DataFrame,
    series: OrderedGroups,
    specs: Mapping[str, RunSpec],
    max_gap_minutes: int | None = None,
    min_samples: int = 1,
) -> DataFrame:
    """Return one row per run for each spec. All specs share one shuffle and one sort.

    A run ends when its state changes or the gap to the next reading exceeds ``max_gap_minutes``.
    Each row has ``meter_id``, ``track`` (the spec's name), ``state``, ``first_reading_id``,
    ``run_start``, ``run_end``, ``samples``, and the ``total``, ``lowest`` and ``highest`` of the
    spec's value.
    """
    max_gap = None if max_gap_minutes is None else max_gap_minutes * MICROS_PER_MINUTE
    is_boundary = col("opens_block") | col("closes_block")
    has_min_samples = col("samples") >= min_samples

    candidate_runs = _find_partial_runs(readings, series, specs, max_gap)
    if series.cuts:
        partial_runs = candidate_runs.filter(is_boundary | has_min_samples).withColumn(
            "inside", when(~is_boundary, col(BLOCK_COLUMN))
        )
        candidate_runs = _merge_partial_runs(partial_runs, max_gap)
    runs = candidate_runs.filter(col("state").isNotNull() & has_min_samples)
    return runs.withColumns(
        {f"run_{bound}": from_micros(col(bound)) for bound in ("start", "end")}
    )


def _continues_run(
    state: str, start: str, end: str, window: WindowSpec, max_gap: int | None
) -> Column:
    """Check whether a reading or partial run continues the previous row's run."""
    is_same_state = col(state) == lag(state).over(window)
    if max_gap is None:
        return is_same_state
    return is_same_state & (col(start) - lag(end).over(window) <= max_gap)


def _latest(name: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(name, ignorenulls=True).over(cumulative_window)


def _find_partial_runs(
    readings: DataFrame,
    series: OrderedGroups,
    specs: Mapping[str, RunSpec],
    max_gap: int | None,
) -> DataFrame:
    """Return each block's runs, keeping its first and last reading even if their state is null."""
    block_window = Window.partitionBy("meter_id", BLOCK_COLUMN).orderBy(*series.order)
    with_states = series.in_blocks(readings).withColumns(
        {
            "at": to_micros("reading_ts"),
            **{f"{name}_state": spec.state for name, spec in specs.items()},
        }
    )

    def mark_run_start(name: str) -> Column:
        is_continuation = _continues_run(
            f"{name}_state", "at", "at", block_window, max_gap
        )
        return when(is_continuation, None).otherwise(col("reading_id"))

    with_run_ids = with_states.withColumns(
        {
            "opens_block": lag("at").over(block_window).isNull(),
            "closes_block": lead("at").over(block_window).isNull(),
            **{f"{name}_run": mark_run_start(name) for name in specs},
        }
    ).withColumns(
        {f"{name}_run": _latest(f"{name}_run", block_window) for name in specs}
    )
    spec_structs = [
        struct(
            lit(name).alias("track"),
            col(f"{name}_state").alias("state"),
            col(f"{name}_run").alias("first_reading_id"),
            spec.value.alias("value"),
        )
        for name, spec in specs.items()
    ]
    return (
        with_run_ids.select("*", inline(array(*spec_structs)))
        .filter(col("state").isNotNull() | col("opens_block") | col("closes_block"))
        .groupBy("meter_id", BLOCK_COLUMN, "track", "state", "first_reading_id")
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            count("*").alias("samples"),
            F.sum("value").alias("total"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *[bool_or(flag).alias(flag) for flag in ("opens_block", "closes_block")],
        )
    )


def _merge_partial_runs(partial_runs: DataFrame, max_gap: int | None) -> DataFrame:
    """Merge partial runs that continue across block boundaries.

    Interior runs (``inside`` is set) stay partitioned by block and pass through unchanged.
    """
    window = Window.partitionBy("meter_id", "track", "inside").orderBy(
        BLOCK_COLUMN, "closes_block"
    )
    is_continuation = col("opens_block") & _continues_run(
        "state", "start", "end", window, max_gap
    )
    return (
        partial_runs.withColumn(
            "opener", when(is_continuation, None).otherwise(col("first_reading_id"))
        )
        .withColumn("first_reading_id", _latest("opener", window))
        .groupBy("meter_id", "track", "inside", "state", "first_reading_id")
        .agg(
            *[F.min(name).alias(name) for name in ("start", "lowest")],
            *[F.max(name).alias(name) for name in ("end", "highest")],
            *[F.sum(name).alias(name) for name in ("samples", "total")],
        )
    )
