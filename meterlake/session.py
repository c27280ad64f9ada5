"""Spark session setup and package settings, which are stored in the session configuration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress so well that one megabyte of Parquet justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Even a small day-partitioned write opens one file per day, so avoid coalescing to a few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Settings for local mode, where many short tasks share one heap.
LOCAL_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Listing local day partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that ``--conf`` or ``spark.conf.set`` can override."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per block when splitting ordered groups.
MIN_BLOCK_ROWS = IntSetting("spark.meterlake.minBlockRows", 16_384)
# Target message bytes per task when building a topic's sorted copy.
SORT_TASK_BYTES = IntSetting("spark.meterlake.sortTaskBytes", 32 << 20)
# Target rows per task for joins and aggregations that are sized by their input.
TASK_ROWS = IntSetting("spark.meterlake.taskRows", 500_000)
# Set to 1 to partition the initial tables of a query's working copy by day, as in a lake.
WORKING_COPY_BY_DAY = IntSetting("spark.meterlake.workingCopyByDay", 0)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("meterlake").config(map=RECOMMENDED_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_CONF if is_local(master) else {}
        )
    return builder.config(map=dict(conf or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that fills all task slots, with at most ``TASK_ROWS`` rows per task."""
    return max(task_slots(spark), math.ceil(rows / TASK_ROWS.of(spark)))


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily configure enough shuffle partitions for the row count ``rows``.

    Unlike a repartition, this allows partial aggregation before the shuffle. It modifies the
    session configuration, so it requires a session that no other job uses, such as a stream's own.
    """
    required_count = math.ceil(rows / TASK_ROWS.of(spark))
    current_count = shuffle_partitions(spark)
    if required_count <= min(current_count, task_slots(spark)):
        yield
        return
    overrides = {
        "spark.sql.shuffle.partitions": str(max(required_count, current_count)),
        # AQE would coalesce the partitions by compressed size, which understates memory usage.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
