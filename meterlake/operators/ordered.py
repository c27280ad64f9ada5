"""Skew-tolerant window functions over groups of any size.

``Window.partitionBy(key)`` sorts all rows for a key in one task, and a single meter or dataset can
account for a third of a table. This module range-partitions such groups into blocks using sampled
split points. Each block has its own window, and aggregates from the other blocks come from a
summary with one row per block. Sampling affects only the partitioning; the results are always
exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from meterlake.functions.once import select_without_inlining
from meterlake.session import MIN_BLOCK_ROWS, shuffle_partitions

BLOCK_COLUMN = "_block"
_GROUP_COLUMN = "_group"
# Blocks are hash-partitioned, which balances the load only if each task gets several.
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 50
# Caps the sample, the split points and the broadcast summary, regardless of input size.
_MAX_BLOCKS = 20_000


class RunningAggregate(NamedTuple):
    """An aggregate over the rows that strictly precede, or follow, each row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        # Reverse the sort to look ahead, because Spark recomputes a shrinking frame for every row.
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_block(self, order: Sequence[str]) -> Column:
        """Aggregate an entire block without relying on input row order."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        min_or_max_by = min_by if self.looks_ahead else max_by
        return min_or_max_by(self.value, when(self.value.isNotNull(), struct(*order)))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def nearest_before(value: Column) -> RunningAggregate:
    """Return the nearest preceding non-null value."""
    return RunningAggregate(value, _last_non_null, coalesce)


def nearest_after(value: Column) -> RunningAggregate:
    """Return the nearest following non-null value."""
    return RunningAggregate(value, _last_non_null, coalesce, looks_ahead=True)


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with large groups split into blocks.

    Key and order columns must not be null. The split points (``cuts``) are valid for any DataFrame
    with these columns, so they can be sampled from a cheap scan and reused on derived DataFrames.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple]
    cut_type: StructType

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ) -> OrderedGroups:
        """Split each group that exceeds one task's share of ``rows``. Pass ``count`` if known."""
        spark = rows.sparkSession
        count = rows.count() if count is None else count
        num_blocks = shuffle_partitions(spark) * (_BLOCKS_PER_TASK if keys else 1)
        rows_per_block = max(
            MIN_BLOCK_ROWS.of(spark), math.ceil(count / min(num_blocks, _MAX_BLOCKS))
        )
        split_threshold = _BLOCKS_PER_TASK * (
            rows_per_block if keys else MIN_BLOCK_ROWS.of(spark)
        )
        sort_keys = rows.select(_group_hash(keys).alias(_GROUP_COLUMN), *order)

        split_points = set()
        if count > split_threshold:
            stride = min(_SAMPLES_PER_BLOCK, rows_per_block)
            fraction = stride / rows_per_block
            sample = sorted(map(tuple, sort_keys.sample(fraction, seed=0).collect()))
            for _, members in groupby(sample, itemgetter(0)):
                group = list(members)
                if len(group) > split_threshold * fraction:
                    num_parts = round(len(group) / stride)
                    split_points.update(
                        group[len(group) * part // num_parts]
                        for part in range(1, num_parts)
                    )
        return cls(keys, order, sorted(split_points), sort_keys.schema)

    def with_block(self, rows: DataFrame, name: str, *order: Column) -> DataFrame:
        """Add each row's block index. If given, ``order`` overrides the row's sort values."""
        fields = self.cut_type.names
        values = [_group_hash(self.keys), *(order or map(col, self.order))]
        sort_key = struct(*[value.alias(field) for value, field in zip(values, fields)])
        # The first block's lower bound is all nulls, which sorts before every row.
        bounds_json = json.dumps(
            [dict(zip(fields, bound)) for bound in ((), *self.cuts)], default=str
        )
        lower_bounds = from_json(lit(bounds_json), ArrayType(self.cut_type))

        # Binary search with one projection per step, so that it stays in generated code.
        search_df = rows.withColumns({"_point": sort_key, name: lit(0)})
        position = col(name)
        for bit in reversed(range((len(self.cuts) + 1).bit_length())):
            candidate = position + (1 << bit)
            should_advance = get(lower_bounds, candidate - 1) <= col("_point")
            search_df = search_df.withColumn(
                name, when(should_advance, candidate).otherwise(position)
            )
        # If the optimizer inlined the block expression, it would triple in size at each step.
        return select_without_inlining(search_df, rows.columns, {name: position - 1})

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` and repartition as needed for windows over the keys and block.

        Without keys, block n goes to partition n, so partitions and output files are ordered.
        """
        with_blocks = self.with_block(rows, BLOCK_COLUMN)
        if not self.cuts:
            return with_blocks
        if not self.keys:
            return with_blocks.repartitionById(len(self.cuts) + 1, BLOCK_COLUMN)
        # Force a shuffle: Spark would otherwise reuse an existing partitioning by key alone.
        return with_blocks.repartition(*self.keys, BLOCK_COLUMN)

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add ``BLOCK_COLUMN`` and running aggregates. ``order`` must be unique within a group."""
        partition_keys = [*self.keys, BLOCK_COLUMN]
        with_blocks = self.in_blocks(rows)
        result = with_blocks.withColumns(
            {
                f"_local_{name}": agg.over(partition_keys, self.order)
                for name, agg in aggregates.items()
            }
        )
        if self.cuts:
            # Safe to broadcast: at most two rows per split point, so at most 2 * _MAX_BLOCKS.
            result = result.join(
                broadcast(self._carried(rows, aggregates)), partition_keys, "left"
            )

        def combine_partials(name: str, agg: RunningAggregate) -> Column:
            carried = col(f"_carried_{name}") if self.cuts else lit(None)
            return agg.combine(col(f"_local_{name}"), carried).alias(name)

        passthrough = [name for name in with_blocks.columns if name not in aggregates]
        return result.select(
            *passthrough,
            *[combine_partials(name, agg) for name, agg in aggregates.items()],
        )

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a consecutive, 1-based row number within each group."""
        counted = self.running(rows, **{name: sum_before(lit(1))})
        return counted.withColumn(name, col(name) + 1)

    def _is_cut(self) -> Column:
        if not self.keys:
            return lit(True)
        return _group_hash(self.keys).isin(sorted({bound[0] for bound in self.cuts}))

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each block of a split group, aggregate the preceding or following blocks."""
        block_aggs = [
            agg.of_block(self.order).alias(name) for name, agg in aggregates.items()
        ]
        summary = (
            self.with_block(rows.filter(self._is_cut()), BLOCK_COLUMN)
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(F.max(_group_hash(self.keys)).alias(_GROUP_COLUMN), *block_aggs)
        )
        # Partition this small window even without keys, to avoid Spark's no-partition warning.
        partition_keys = [_GROUP_COLUMN, *self.keys]
        carried = [
            agg._replace(value=col(name))
            .over(partition_keys, [BLOCK_COLUMN])
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return summary.select(*self.keys, BLOCK_COLUMN, *carried)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    count: int | None = None,
) -> DataFrame:
    """Add a 1-based row number by ``order`` within each group, or globally if there are no keys."""
    return (
        OrderedGroups.of(rows, keys, order, count)
        .numbered(rows, name)
        .drop(BLOCK_COLUMN)
    )
