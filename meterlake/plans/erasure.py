"""Delete meters as of a cutoff timestamp, so the result is independent of ingestion progress.

A deletion removes readings produced at or before its ``requested_at``. Some may still be on the
topic, so the cutoff is recorded first, and ingestion filters out the events it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake.errors import retry_on_conflict
from meterlake.operators.joins import lookup_join, prefilter_by_keys
from meterlake.schemas import METERS, READINGS, TableSpec
from meterlake.sources.lake import Lake

ERASURES = TableSpec(
    "meter_erasures",
    {"meter_id": "bigint", "erased_until": "timestamp_ntz"},
    key=("meter_id",),
)


def erase_meters(lake: Lake, requests: DataFrame) -> None:
    """Apply ``delete`` requests as of their ``requested_at``, keeping events produced later.

    Safe to rerun and to run concurrently with ingestion. The rollup is not updated.
    """
    deletions = requests.filter((col("op") == "delete") & col("meter_id").isNotNull())
    cutoffs = deletions.select("meter_id", "requested_at")
    deleted_ids = deletions.select("meter_id").distinct()

    def upsert_erasures() -> None:
        table = lake.table(ERASURES)
        latest = (
            table.read().union(cutoffs).groupBy("meter_id").agg(F.max("erased_until"))
        )
        table.overwrite(latest.toDF(*ERASURES.columns))

    def unregister_meters() -> None:
        lake.table(METERS).remove(
            lambda stored: lookup_join(stored, deleted_ids, "meter_id", "left_anti")
        )

    retry_on_conflict(upsert_erasures)
    remove_erased_readings(lake)
    retry_on_conflict(unregister_meters)


def remove_erased_readings(lake: Lake) -> None:
    """Remove stored readings covered by a recorded erasure."""

    def remove_readings() -> None:
        erasures = lake.table(ERASURES).read()
        table = lake.table(READINGS)
        candidates = prefilter_by_keys(table.read(), erasures, ["meter_id"]).join(
            erasures, "meter_id"
        )
        table.remove(
            lambda df: exclude_erased(df, erasures), candidates.filter(_is_erased())
        )

    retry_on_conflict(remove_readings)


def exclude_erased(readings: DataFrame, erasures: DataFrame) -> DataFrame:
    """Filter out readings or events covered by an erasure."""
    return (
        readings.join(erasures, "meter_id", "left")
        .filter(~_is_erased())
        .drop("erased_until")
    )


def _is_erased() -> Column:
    """Check whether an erasure covers a reading.

    Readings that bypassed the topic have no ``produced_at`` and count as older than any erasure.
    """
    cutoff = col("erased_until")
    produced_at = col("produced_at")
    return cutoff.isNotNull() & (produced_at.isNull() | (produced_at <= cutoff))
